"""Toxicity by compression: text is toxic that a dictionary of toxic text packs better than one of ordinary text.

Two zstandard dictionaries are made from labelled documents. Both hold the same common words; then each
has what is telling for its class: beginnings of words that many of its documents have and few of the
other's. A text's windows are its words, each with the spaces beside it. Every window is packed with
both dictionaries, and how many windows save how many bytes gives the score, by weights fitted to the
labels. A worker packs a word once and remembers the bytes saved.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdspark.llm import words

#: At most so many labelled documents of each class are used to fit the model.
SAMPLE_ROWS = 1000
COMMON_BYTES = 512
#: What stands before each window costs the same with either dictionary and makes it worth packing; no
#: match begins in the last 8 bytes of an input or a dictionary.
LEAD, TAIL = b" the text goes on with", bytes(range(1, 9))
#: Savings in bytes that are counted.
THRESHOLDS = (2, 3, 4)
#: Lengths of word beginnings, with the space before them.
SHORTEST, LONGEST = 5, 14
MOST_FRAGMENTS = 40
#: A fragment is telling if it is so many times as frequent in its own class, and has at least this share of it.
TIMES, LEAST_SHARE = 20, 0.01
#: What a document counts for once it has one more of the chosen fragments.
FADE = 0.7
PARAMETERS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_GREEDY, min_match=4, window_log=17, hash_log=12, chain_log=12, search_log=4, target_length=8,
    format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False)
SPACED = bytes(32 if x else low for x, low in zip(words.PUNCTUATION, words.LOWER.tolist()))


class Model(NamedTuple):
    """``toxic`` and ``ordinary`` are dictionaries; the rest is a logistic regression over features()."""

    toxic: bytes
    ordinary: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def beginnings(text: bytes) -> set[bytes]:
    """Beginnings of the text's words, and short words whole, each with the spaces beside it."""
    return {x[:k] for w in set(text.split()) if (x := b" " + w + b" ") for k in range(SHORTEST, min(len(x), LONGEST) + 1)}


def telling(texts: list[bytes], others: Counter, n_others: int) -> list[bytes]:
    """Fragments that together cover the texts several times over and are rare in the other class.

    The next fragment is the one in most texts, where a text counts for less with each fragment it
    already has. So a group of copies adds a fragment or two, not all of its words."""
    has: dict[bytes, list[int]] = {}
    for i, text in enumerate(texts):
        for fragment in beginnings(text):
            has.setdefault(fragment, []).append(i)
    n = len(texts)
    left = {f: np.array(v) for f, v in has.items() if len(v) >= max(2, LEAST_SHARE * n) and len(v) / n > TIMES * (others[f] + 0.5) / (n_others + 1)}
    worth, chosen = np.ones(n), []
    while left and len(chosen) < MOST_FRAGMENTS:
        best = max(left, key=lambda f: (round(worth[left[f]].sum(), 6), len(f), f))
        if worth[left[best]].sum() < LEAST_SHARE * n:
            break
        worth[left[best]] *= FADE
        chosen.append(best)
        left = {f: v for f, v in left.items() if not (f.startswith(best) or best.startswith(f))}
    return chosen


def dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    """Raw zstandard dictionaries of equal length, so that equal matches cost the same."""
    in_ordinary = Counter(f for t in ordinary for f in beginnings(t))
    own = b"".join(reversed(telling(toxic, in_ordinary, len(ordinary))))
    frequent = [b" " + w + b" " for w, _ in Counter(w for t in ordinary for w in set(t.split())).most_common()]
    common = b"".join(reversed(frequent[:1000]))[-COMMON_BYTES:]
    other = b"".join(frequent[1000:5000])[: len(own)].rjust(len(own))
    return common + own + LEAD + TAIL, common + other + LEAD + TAIL


class Scorer:
    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = (zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=PARAMETERS) for d in (toxic, ordinary))
        self.known = words.Remembered()

    def saved(self, word: bytes) -> int:
        window = LEAD + b" " + word + b" " + TAIL
        return len(self.ordinary.compress(window)) - len(self.toxic.compress(window))

    def features(self, texts: pa.Array) -> np.ndarray:
        """A row for each text: for each threshold the share and the logarithm of the number of windows
        that save so much, and the logarithm of the number of windows."""
        rows = []
        for block in words.blocks(texts):
            found = words.find_words(block, words.PUNCTUATION, lower=True)
            hashes = words.word_hashes(found)
            saved, missing = self.known.look_up(hashes)
            if len(missing):
                unique, example, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
                data, example = found.data.tobytes(), missing[example]
                new = np.array([self.saved(data[a:b]) for a, b in zip(found.start[example].tolist(), found.stop[example].tolist())], np.int32)
                saved[missing] = new[which]
                self.known.remember(unique, new)
            sums = [np.concatenate(([0], np.cumsum(saved >= k))) for k in THRESHOLDS]
            counts = np.array([s[found.first[1:]] - s[found.first[:-1]] for s in sums])
            sizes = np.diff(found.first)
            rows.append(np.column_stack((*(counts / np.maximum(sizes, 1)), *np.log1p(counts), np.log1p(sizes))))
        return np.concatenate(rows) if rows else np.zeros((0, 2 * len(THRESHOLDS) + 1))


def spaced(text: bytes) -> bytes:
    """A-Z as a-z, and a space for each other ASCII character but letters and digits."""
    return text.translate(SPACED)


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights (the constant last) of a regression with a small penalty, by Newton's method."""
    x = np.column_stack((x, np.ones(len(x))))
    weights, penalty = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + penalty, x.T @ (y - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit(texts: list[bytes], toxic: list[bool]) -> Model | None:
    """None unless both classes have at least two documents. The weights are fitted to documents that
    the dictionaries used for them haven't seen; the model's own dictionaries are made from all."""
    y = np.array(toxic, bool)
    if min(y.sum(), (~y).sum()) < 2:
        return None
    plain, column = [spaced(t) for t in texts], pa.array(texts, pa.large_binary())

    def made(of: np.ndarray) -> tuple[bytes, bytes]:
        return dictionaries([plain[i] for i in np.flatnonzero(of & y)], [plain[i] for i in np.flatnonzero(of & ~y)])

    half = np.zeros(len(y), bool)
    for kind in (y, ~y):
        half[np.flatnonzero(kind)[::2]] = True
    x = np.zeros((len(y), 2 * len(THRESHOLDS) + 1))
    for own in (half, ~half):
        x[~own] = Scorer(*made(own)).features(column.filter(pa.array(~own)))
    centre, scale = x.mean(0), x.std(0) + 1e-9
    return Model(*made(half | True), centre, scale, logistic((x - centre) / scale, y))


def sampled(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            label_column: str = "toxic", rows: int = SAMPLE_ROWS) -> tuple[list[bytes], list[bool]]:
    """At most ``rows`` labelled documents of each class, chosen by a hash of their ids."""
    wanted = [labels.where(F.col(label_column) == kind).select(F.col(id_column).alias("id"), F.lit(bool(kind)).alias("is_toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(rows) for kind in (0, 1)]
    found = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        F.broadcast(wanted[0].union(wanted[1])), "id").orderBy(F.xxhash64("id"), "text").collect()  # 2 * rows at most
    return [(r["text"] or "").encode() for r in found], [r["is_toxic"] for r in found]


@lru_cache(maxsize=2)
def scorer(toxic: bytes, ordinary: bytes) -> Scorer:
    """Kept by a worker from task to task."""
    return Scorer(toxic, ordinary)


def toxicity(text: Column, model: Model | None) -> Column:
    """A whole text's score from 0 to 1; null and empty texts are texts without windows, and
    without a model every score is 0."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = scorer(model.toxic, model.ordinary).features(texts)
        z = (x - model.centre) / model.scale @ model.weights[:-1] + model.weights[-1]
        return pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return score(text)

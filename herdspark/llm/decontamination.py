"""Benchmark decontamination: documents that hold a benchmark item, word for word or with some edits.

A random walk turns each word sequence into a longer one in which few edits leave most places equal
(the embedding of Chakraborty, Goldenberg and Koucky): edit distance becomes Hamming distance. Some of
the places, drawn anew again and again, are the key under which windows of the documents meet items. The
number of draws follows from the recall asked for. Every pair that meets is checked by the exact edit
distance of the whole item.

The longer a walk, the further edits drive it off. So items are embedded in segments: where at most a fifth
of an item's words are edited, that holds for one of its segments at least. Windows begin where a text
shares a few consecutive words with a segment. A segment within the limit always keeps such a run, so this
leaves no pair out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdspark.llm import words

#: Edits (words added, left out or exchanged) that an item may have, for each of its words.
EDITS = 0.2
RUN_WORDS = 3
RECALL = 0.99
PLACES = 3
WALKS = 10
#: Words in a segment, about; an item of fewer than one and a half times as many is one segment.
SEGMENT = 20
#: A walk has three times as many steps as the row has words. Places are drawn from this share of them, after which
#: few walks have passed the last word: rows whose places all lie beyond it would meet every row of their length.
WALKED = 0.55
#: The share of places that stay equal in a walk over a segment with as many edits as it may have.
STEADY = 0.4
#: Windows embedded at a time, and items searched for at a time.
WINDOWS, ITEMS = 1 << 14, 1 << 13
#: Words of items compared at a time.
CELLS = 1 << 19


class Leaks(NamedTuple):
    """Text number, item number, first word of the window, edit distance in words."""

    text: np.ndarray
    item: np.ndarray
    word: np.ndarray
    distance: np.ndarray


def walked(rows: np.ndarray, lengths: np.ndarray, walk: int) -> np.ndarray:
    """The embedding of each row, as the place in the row that each of its steps writes down. That
    place's word and the step decide whether the walk goes on to the next one."""
    coins = words.mix(np.pad(rows, ((0, 0), (0, 1))) + np.uint64(walk * 0x9E3779B97F4A7C15 % (1 << 64))).ravel()
    begin = np.arange(len(rows)) * (rows.shape[1] + 1)
    at, end = begin.copy(), begin + lengths
    out = np.zeros((math.ceil(3 * rows.shape[1] * WALKED), len(rows)), np.int64)
    for step in range(len(out)):
        out[step] = at
        at += (coins[at] >> np.uint64(step % 64) & np.uint64(1)).astype(np.int64)
        np.minimum(at, end, out=at)
    return out - begin


def keys(rows: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """A key of each row for each draw of PLACES places."""
    draws = math.ceil(math.log(1 - RECALL) / math.log(1 - STEADY**PLACES))
    random, every = np.random.default_rng(5), np.arange(len(rows))
    padded = np.pad(rows, ((0, 0), (0, 1)))
    for walk in range(WALKS):
        out = walked(rows, lengths, walk)
        for _ in range(-(-draws // WALKS)):
            key = lengths.astype(np.uint64)
            for share in random.random(PLACES):
                key = (key ^ padded[every, out[(share * 3 * WALKED * lengths).astype(np.int64), every]]) * np.uint64(0xD1342543DE82EF95)
            yield key


def closest(contexts: np.ndarray, items: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least edit distance between each item and any part of the context in its row, and where the first
    such part begins. Both are given from their last word to their first."""
    width = contexts.shape[1]
    steps = np.arange(width + 1)
    least, begin, row = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64), np.zeros((len(items), width + 1), np.int64)
    for i in range(int(lengths.max(initial=0))):
        new = np.empty_like(row)
        new[:, 0] = i + 1
        new[:, 1:] = np.minimum(row[:, :-1] + (contexts != items[:, i, None]), row[:, 1:] + 1)
        row = np.minimum.accumulate(new - steps, axis=1) + steps
        done = lengths == i + 1
        least[done] = row[done].min(axis=1)
        begin[done] = row[done][:, ::-1].argmin(axis=1)
    return least, begin


class Benchmark:
    """Items prepared for the search; items without words are never found."""

    def __init__(self, texts: list[str | None]):
        found = [self._words(b) for b in words.blocks(pa.array(texts, pa.string()))]
        rows = [h[w.first[i] : w.first[i + 1]] for w, h in found for i in range(len(w.first) - 1)]
        self.numbers = np.array([i for i, r in enumerate(rows) if len(r)], np.int64)
        rows = [rows[i] for i in self.numbers]
        self.lengths = np.array([len(r) for r in rows], np.int64)
        self.edits = (self.lengths * EDITS).astype(np.int64)
        self.items = np.zeros((len(rows), int(self.lengths.max(initial=1))), np.uint64)
        for i, r in enumerate(rows):
            self.items[i, : len(r)] = r[::-1]
        cuts = [np.linspace(0, len(r), max(1, round(len(r) / SEGMENT)) + 1).astype(np.int64) for r in rows]
        self.owner = np.repeat(np.arange(len(rows)), [len(c) - 1 for c in cuts])
        self.offset = np.concatenate([np.zeros(0, np.int64), *(c[:-1] for c in cuts)])
        self.sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(c) for c in cuts)])
        self.longest = int(self.sizes.max(initial=1))
        segments = np.zeros((len(self.owner), self.longest), np.uint64)
        for i, (item, at, n) in enumerate(zip(self.owner, self.offset, self.sizes)):
            segments[i, :n] = rows[item][at : at + n]
        edits = (self.sizes * EDITS).astype(np.int64)
        runs = np.minimum(RUN_WORDS, -(-(self.sizes - edits) // (edits + 1)))
        self.runs = {}
        for run in sorted(set(runs.tolist())):
            places = [(h, i, at) for i in np.flatnonzero(runs == run) for at, h in enumerate(words.window_hashes(segments[i, : self.sizes[i]], run).tolist())]
            places.sort()
            hashes = np.array([p[0] for p in places], np.uint64)
            seen = np.zeros(1 << 20, bool)
            seen[hashes % np.uint64(len(seen))] = True
            self.runs[run] = (hashes, np.array([p[1] for p in places]), np.array([p[2] for p in places]), seen)
        self.tables = []
        for key in keys(segments, self.sizes) if len(rows) else ():
            order = np.argsort(key, kind="stable")
            self.tables.append((key[order], order))

    @staticmethod
    def _words(block: words.Block) -> tuple[words.Words, np.ndarray]:
        found = words.find_words(block, words.PUNCTUATION, lower=True)
        return found, words.word_hashes(found)

    def _windows(self, found: words.Words, hashes: np.ndarray) -> np.ndarray:
        """Text number, first word and length of the windows that share a run of words with a segment."""
        text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
        starts = [np.zeros((0, 3), np.int64)]
        for run, (known, segments, places, seen) in self.runs.items():
            here = words.window_hashes(hashes, run)
            at = np.flatnonzero(seen[here % np.uint64(len(seen))])
            low, high = np.searchsorted(known, here[at], "left"), np.searchsorted(known, here[at], "right")
            at, low, n = at[high > low], low[high > low], (high - low)[high > low]
            which = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            at = np.repeat(at, n)
            begin = np.maximum(at - places[which], found.first[text[at]])
            starts.append(np.column_stack((text[at], begin, self.sizes[segments[which]])))
        return np.unique(np.concatenate(starts), axis=0)

    def _met(self, text: np.ndarray, begin: np.ndarray, length: np.ndarray, found: words.Words, hashes: np.ndarray) -> np.ndarray:
        """Text number, item and the word at which the item would begin, for windows that meet a segment. Words
        are given in steps of an item's edits, as all windows of a step are checked by one comparison."""
        at = begin[:, None] + np.arange(self.longest)
        inside = (at < found.first[text + 1, None]) & (np.arange(self.longest) < length[:, None])
        window = np.where(inside, hashes[np.minimum(at, len(hashes) - 1)], np.uint64(0))
        pairs = []
        for key, (known, order) in zip(keys(window, length), self.tables):
            low, high = np.searchsorted(known, key, "left"), np.searchsorted(known, key, "right")
            n = high - low
            pairs.append(np.repeat(np.arange(len(key)), n) * len(self.owner) + order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())])
        window, segment = np.divmod(np.unique(np.concatenate(pairs)), len(self.owner))
        item = self.owner[segment]
        step = self.edits[item] + 1
        return np.column_stack((text[window], item, (begin[window] - self.offset[segment]) // step * step))

    def find(self, texts: pa.Array) -> Leaks:
        """For each text and each item in it, the closest part of the text."""
        rows = [np.zeros((0, 4), np.int64)]
        for block in words.blocks(texts) if len(self.items) else ():
            found, hashes = self._words(block)
            windows = self._windows(found, hashes)
            met = [self._met(*windows[i : i + WINDOWS].T, found, hashes) for i in range(0, len(windows), WINDOWS)]
            pairs = np.unique(np.concatenate(met), axis=0) if met else np.zeros((0, 3), np.int64)
            pairs = pairs[np.argsort(self.lengths[pairs[:, 1]], kind="stable")]  # items of like length together
            low = 0
            while low < len(pairs):
                high = low + max(1, CELLS // int(self.lengths[pairs[min(low + WINDOWS, len(pairs)) - 1, 1]]))
                text, item, begin = pairs[low:high].T
                low, lengths, edits = high, self.lengths[item], self.edits[item]
                margin, longest = int(edits.max()), int(lengths.max())
                at = begin[:, None] + np.arange(longest + 2 * margin - 1, -margin - 1, -1)
                inside = (at >= found.first[text, None]) & (at < found.first[text + 1, None])
                distance, first = closest(np.where(inside, hashes[np.clip(at, 0, len(hashes) - 1)], np.uint64(0)), self.items[item], lengths)
                word = np.maximum(begin - margin + first - found.first[text], 0)
                rows.append(np.column_stack((text + block.first, self.numbers[item], word, distance))[distance <= edits])
        found = np.concatenate(rows)
        found = found[np.lexsort((found[:, 2], found[:, 3], found[:, 1], found[:, 0]))]
        first = np.ones(len(found), bool)
        first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
        return Leaks(*found[first].T)


def benchmarks(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> Iterator[tuple[list, Benchmark]]:
    """The items' ids and the prepared items, ITEMS at a time, so a large set is searched in blocks."""
    rows: list = []
    for row in items.select(id_column, text_column).toLocalIterator():
        rows.append(row)
        if len(rows) == ITEMS:
            yield [r[0] for r in rows], Benchmark([r[1] for r in rows])
            rows = []
    if rows:
        yield [r[0] for r in rows], Benchmark([r[1] for r in rows])


def find_leaks(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row for each document and item found in it: their ids, the first word of the closest window
    and its edit distance in words.

    Letters A-Z count as a-z and ASCII punctuation as space. Null and empty texts hold nothing and
    items without words are never found. Repeated rows give repeated results. No shuffle.
    """
    kind, item_kind = documents.schema[id_column].dataType.simpleString(), items.schema[item_column].dataType.simpleString()
    schema = f"id {kind}, item {item_kind}, first_word long, distance long"
    found = documents.sparkSession.createDataFrame([], schema)
    for item_ids, benchmark in benchmarks(items, item_column, item_text_column):
        def search(batches: Iterator[pa.RecordBatch], item_ids=item_ids, benchmark=benchmark) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = benchmark.find(batch.column(1))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(leaks.text)), pa.array([item_ids[i] for i in leaks.item], pa.int64()) if item_kind == "bigint"
                    else pa.array([item_ids[i] for i in leaks.item]), pa.array(leaks.word), pa.array(leaks.distance)], ["id", "item", "first_word", "distance"])

        found = found.union(documents.select(id_column, text_column).mapInArrow(search, schema))
    return found.withColumnsRenamed({"id": id_column, "item": item_column})


def is_leaked(text: Column, benchmark: Benchmark) -> Column:
    """Whether the text holds any of the items."""
    @F.arrow_udf("boolean")
    def leaked(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts), bool)
        found[benchmark.find(texts).text] = True
        return pa.array(found)

    return leaked(text)

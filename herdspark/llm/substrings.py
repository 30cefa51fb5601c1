"""Removal of word sequences that an earlier document already has, by level-wise doubling.

A long window can only be repeated if the shorter ones in it are. So windows are first compared at a
short length; those that occur in one document alone are dropped, the others are extended to twice the
length and compared again, until the full length is reached or no candidate is left. At each short level
a full window stands for itself with the short window in it that has the least hash: equal windows
choose alike, and neighbours mostly choose the same one, so a level compares a quarter of the places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdspark.llm import words
from herdspark.llm.store import stored

WINDOW_WORDS = 13
SHORTEST = 8


def levels(length: int) -> list[int]:
    """Window lengths from at most SHORTEST words up to ``length``, each at most twice the last."""
    found = [length]
    while found[0] > SHORTEST:
        found.insert(0, -(-found[0] // 2))
    return found


def window_keys(found: words.Words, hashes: np.ndarray, level: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` words within one text: its first word, and the least hash of the
    windows of ``level`` words in it."""
    short = words.window_hashes(hashes, level)
    n = max(0, len(hashes) - length + 1)
    least, span = short, 1
    while span < length - level + 1:  # minimum over 1, 2, 4, ... neighbours
        step = min(span, length - level + 1 - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    start = np.flatnonzero(np.arange(n) + length <= found.text_end()[:n])
    return start, least[start].view(np.int64)


def candidates(documents: DataFrame, level: int, before: int | None, length: int) -> DataFrame:
    """The different keys of each document (id, text and, after the first level, ``keys``: those of the
    level before that are still repeated)."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(1)):
                found = words.find_words(block)
                hashes = words.word_hashes(found)
                start, key = window_keys(found, hashes, level, length)
                text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))[start]
                if before:
                    alive = repeated(batch.column(2).slice(block.first, len(found.first) - 1), text, window_keys(found, hashes, before, length)[1])
                    text, key = text[alive], key[alive]
                new = np.ones(len(key), bool)
                new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(key[new]), batch.column(0).take(pa.array(text[new] + block.first))], ["key", "id"])

    return documents.mapInArrow(emit, "key long, id long")


def repeated(keys: pa.Array, text: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether each key is in its text's list."""
    sizes = np.diff(keys.offsets.to_numpy()) if len(keys) else np.zeros(0, np.int64)
    listed = keys.flatten().to_numpy()
    owner = np.repeat(np.arange(len(keys)), np.where(keys.is_valid().to_numpy(zero_copy_only=False), sizes, 0))
    salt = lambda k, t: words.mix(k.view(np.uint64) ^ words.mix(t.astype(np.uint64) + np.uint64(1)))
    return np.isin(salt(key, text), salt(listed, owner))


def shared_keys(keys: DataFrame, earlier_only: bool) -> DataFrame:
    """Each document's keys that other documents have too, or that one with a smaller id has."""
    spread = keys.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("key", "least")
    found = keys.join(spread, "key")
    return (found.where("id > least") if earlier_only else found).groupBy("id").agg(F.collect_list("key").alias("keys"))


def without_repeats(documents: DataFrame, length: int) -> DataFrame:
    """The result for each document, given the keys of its windows that are to go."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(1)):
                found = words.find_words(block)
                hashes = words.word_hashes(found)
                start, key = window_keys(found, hashes, length, length)
                text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))[start]
                gone = start[repeated(batch.column(2).slice(block.first, len(found.first) - 1), text, key)]
                change = np.bincount(gone, minlength=len(hashes) + length + 1) - np.bincount(gone + length, minlength=len(hashes) + length + 1)
                kept = np.cumsum(change)[: len(hashes)] == 0
                before = np.concatenate(([0], np.cumsum(kept)))[found.first]
                at = np.flatnonzero(kept)
                data = block.data.tobytes()
                pieces = [data[a:b] for a, b in zip(found.start[at].tolist(), found.stop[at].tolist())]
                texts = [b" ".join(pieces[a:b]) for a, b in zip(before[:-1].tolist(), before[1:].tolist())]
                n_words = np.diff(found.first)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(texts)), pa.array(n_words), pa.array(n_words - np.diff(before)),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts]), pa.array([t.decode() for t in texts], pa.string()),
                ], ["id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return documents.mapInArrow(remove, "id long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = WINDOW_WORDS) -> DataFrame:
    """One row for each document: its id, ``n_words``, ``n_removed``, ``kept_text`` (the words that stay,
    joined by spaces) and ``kept_sha256`` of that text.

    A word goes if a window of ``length`` words that covers it also starts in a document with a smaller
    id; windows are compared by 64-bit hashes at each level. Null and empty texts have no words. Rows
    that share an id count as one document when windows are compared. A null id has no smaller one, so
    nothing is removed from its text. Ids are whole numbers.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    steps = levels(length)
    keys = None
    for before, level in zip([None, *steps], steps):
        rows = candidates(docs if keys is None else docs.join(keys, "id"), level, before, length).where("id is not null")
        rows = rows if keys is None else stored(rows, "windows")
        keys = stored(shared_keys(rows, earlier_only=level == length), "repeated")
    return without_repeats(docs.join(keys, "id", "left"), length).withColumnRenamed("id", id_column)

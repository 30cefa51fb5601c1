"""Removal of byte strings that occur elsewhere in the corpus, found with suffix arrays.

Every string of LENGTH bytes has an anchor: the ANCHOR bytes in it with the least hash. Equal strings have
equal anchors at the same place, so only anchors that occur twice matter, and an anchor's surroundings
hold all strings it stands for. Equal surroundings are repeated as a whole and count once from there on. All
different ones are cut where they part from each other; a suffix array over the pieces of many anchors gives,
for each piece, the longest string from there on that another surrounding of the same anchor has too.
Anchors with very many different surroundings are lengthened first, until no task has to compare them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdspark.llm import words
from herdspark.llm.store import stored
from herdspark.llm.suffixes import suffix_array

LENGTH = 200
ANCHOR = 32
#: Anchors with more different surroundings than this are lengthened.
MOST_DIFFERENT = 10_000


def anchors(block: words.Block, length: int) -> tuple[np.ndarray, ...]:
    """Text number, place in the text, bytes of the surrounding before and after it, hash of the anchor
    and hash of the surrounding."""
    data, offsets = block.data, block.offsets
    values = words.BYTE_VALUES[data]
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    start = np.arange(len(data) - ANCHOR + 1)
    hashes = words.range_hashes(values, start, start + ANCHOR)
    bits = np.uint64(len(data).bit_length())
    least, span = hashes >> bits << bits | start.astype(np.uint64), 1  # the first of equal anchors
    while span < length - ANCHOR + 1:
        step = min(span, length - ANCHOR + 1 - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = offsets[1:][text[:n]] - start[:n] >= length
    at = np.unique((least[:n] & ((np.uint64(1) << bits) - np.uint64(1)))[whole]).astype(np.int64)
    text = text[at]
    before = np.minimum(at - offsets[text], length - ANCHOR)
    after = np.minimum(offsets[text + 1] - at, length)
    around = words.range_hashes(values, at - before, at + after, seed=1) ^ words.mix((before * length + after).astype(np.uint64))
    return text, at - offsets[text], before, after, hashes[at].view(np.int64), around.view(np.int64)


def occurrences(documents: DataFrame, length: int) -> DataFrame:
    """One row for each anchor of each document (id, text)."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch.column(1)):
                text, place, before, after, anchor, around = anchors(block, length)
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor), pa.array(around), batch.column(0).take(pa.array(text + block.first)), pa.array(place),
                    pa.array(before.astype(np.int32)), pa.array(after.astype(np.int32))], ["anchor", "around", "id", "place", "before", "after"])

    return documents.mapInArrow(emit, "anchor long, around long, id long, place long, before int, after int")


def partings(sides: list[bytes], group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where texts part from others of their group: text number, length of the beginning up to there, and a
    number that only texts with the same beginning share. A text's greatest length is all it shares with any."""
    order = np.array(sorted(range(len(sides)), key=[g.to_bytes(4) + x for g, x in zip(group.tolist(), sides)].__getitem__))
    size = np.array([len(x) for x in sides])[order]
    width = int(size.max()) + 1
    data = np.frombuffer(b"".join([sides[i].ljust(width, b"\0") for i in order.tolist()]), np.uint8).reshape(-1, width)
    differing = data[1:] != data[:-1]
    shared = np.minimum(np.where(differing.any(1), differing.argmax(1), width), np.minimum(size[1:], size[:-1]))
    shared[np.diff(group[order]) != 0] = 0
    found, used = [(np.zeros(0, np.int64),) * 3], 0
    for length in np.unique(shared[shared > 0]).tolist():
        same = np.concatenate(([0], np.cumsum(shared < length)))
        part = np.zeros(same[-1] + 1, bool)
        part[same[1:][shared == length]] = True
        at = np.flatnonzero(part[same])
        found.append((order[at], np.full(len(at), length), same[at] + used))
        used += len(part)
    return tuple(np.concatenate(x) for x in zip(*found))


def repeated_spans(before: list[bytes], after: list[bytes], group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings of at least ``length`` bytes that a surrounding (bytes before its anchor, bytes from its
    start on) shares with others of its group. All hold the anchor, so together they are one range: number of
    the surrounding, and start and stop relative to the anchor.

    Each surrounding is cut into pieces where it parts from others, on either side. The pieces of all are
    one sequence; in its suffix array the longest string from a piece on is shared with a neighbour."""
    n = len(before)
    left, left_size, left_piece = partings([x[::-1] for x in before], group)
    right, right_size, right_piece = partings(after, group)
    reach = np.zeros((2, n), np.int64)
    reach[0, left], reach[1, right] = left_size, right_size  # the sizes ascend, so the greatest stays
    long = reach.sum(0) >= length
    ends = np.flatnonzero(long)
    row = np.concatenate((left, right, ends))
    place = np.concatenate((-left_size, right_size, np.full(len(ends), np.iinfo(np.int64).max)))
    pieces = np.concatenate((left_piece, right_piece + left_piece.max(initial=0) + 1)) + n
    pieces = np.concatenate((pieces, n - 1 - ends))  # nothing goes on from one surrounding to the next
    order = np.lexsort((place, row))
    order = order[long[row[order]]]
    row, place, pieces = row[order], place[order], pieces[order]

    order = np.array(suffix_array(pieces), np.int64)
    shared, alike, step = np.zeros(len(order) + 1, np.int64), np.arange(1, len(order)), 0
    while len(alike):
        alike = alike[pieces[order[alike] + step] == pieces[order[alike - 1] + step]]
        step += 1
        shared[alike] = step
    most = np.maximum(shared[:-1], shared[1:])
    order, most = order[most > 0], most[most > 0]
    start, stop = np.minimum(place[order], 0), place[order + most - 1]
    inner = (place[order] > 0) & (place[order - 1] > 0) & (row[order - 1] == row[order])  # begins behind the anchor's start
    found = ~inner & (stop - start >= length)
    row, least, greatest = row[order][found], np.zeros(n, np.int64), np.zeros(n, np.int64)
    np.minimum.at(least, row, start[found])
    np.maximum.at(greatest, row, stop[found])
    row = np.flatnonzero(greatest)
    return row, least[row], greatest[row]


def compared(groups: DataFrame, length: int) -> DataFrame:
    """The repeated spans of surroundings that occur once; ``groups`` has all different ones of an anchor."""
    def spans(rows: pa.Table) -> pa.RecordBatch:
        group = np.cumsum(np.diff(rows["anchor"].to_numpy(), prepend=0) != 0)
        sizes, around = rows["before"].to_pylist(), rows["bytes"].to_pylist()
        row, start, stop = repeated_spans([x[:k] for x, k in zip(around, sizes)], [x[k:] for x, k in zip(around, sizes)], group, length)
        place = rows["place"].to_numpy()[row]
        return pa.RecordBatch.from_arrays([pa.array(rows["id"].to_numpy()[row]), pa.array(place + start), pa.array(place + stop)], ["id", "start", "stop"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            anchors = batch.column(0).to_numpy()
            whole = int(np.argmax(anchors == anchors[-1])) if len(anchors) else 0  # the last anchor may go on in the next batch
            if whole or waiting and len(anchors) and waiting[-1].column(0)[-1].as_py() != anchors[0]:
                yield spans(pa.Table.from_batches([*waiting, batch.slice(0, whole)]))
                waiting = []
            waiting.append(batch.slice(whole))
        if waiting and sum(map(len, waiting)):
            yield spans(pa.Table.from_batches(waiting))

    return groups.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "id long, start long, stop long")


def packed(text: Column) -> Column:
    """Texts as they cross a shuffle: compressed, which halves what is written."""
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=3).compress
        return pa.array([compress(x.as_py() or b"") for x in texts.cast(pa.large_binary())], pa.binary())

    return pack(text)


def flattened(lists: pa.ListArray) -> tuple[np.ndarray, pa.StructArray]:
    """The entries of all lists, and for each the row it is from; a null list has none."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()), lists.flatten()


def merged(row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges that touch or overlap within a row as one, in order."""
    base = row << 40  # longer than any text
    order = np.argsort(base + start)
    start, stop = (base + start)[order], np.maximum.accumulate((base + stop)[order])
    first = np.concatenate(([True], start[1:] > stop[:-1]))[: len(start)]
    last = np.concatenate((first[1:], [True]))[: len(start)]
    row = row[order][first]
    return row, start[first] - (row << 40), stop[last] - (row << 40)


def surroundings(documents: DataFrame) -> DataFrame:
    """The bytes around the places listed for each document (id, packed text, places)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            row, places = flattened(batch.column(2))
            place, before, after = (places.field(i).to_numpy() for i in (1, 2, 3))
            texts = [unpack(text.as_py()) for text in batch.column(1)]
            around = [texts[i][a:b] for i, a, b in zip(row.tolist(), (place - before).tolist(), (place + after).tolist())]
            yield pa.RecordBatch.from_arrays([places.field(0), batch.column(0).take(pa.array(row)), places.field(1), places.field(2), pa.array(around, pa.binary())],
                                             ["anchor", "id", "place", "before", "bytes"])

    return documents.mapInArrow(read, "anchor long, id long, place long, before int, bytes binary")


def halves(rows: DataFrame, length: int) -> DataFrame:
    """Each surrounding twice, with a longer anchor: once for its strings that begin ``low`` to the middle
    bytes before the anchor, once for the rest up to ``high``. What all strings of a half have in common is
    the new anchor, what they cover together the new surrounding."""
    names = ["anchor", "around", "id", "place", "before", "low", "high", "bytes"]

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for id_, place, before, low, high, around in zip(*(c.to_pylist() for c in batch.columns)):
                middle, after = (low + high) // 2, len(around) - before
                for a, b in ((low, middle), (middle + 1, high)) if low < high else ():
                    if before >= a and after >= length - b:  # else the text ends too early for these strings
                        own = min(before, b)
                        part = around[before - own : before + length - a]
                        anchor = xxhash.xxh3_64_intdigest(around[before - a : before + length - b], a << 16 | b)
                        out.append((anchor - (1 << 63), xxhash.xxh3_64_intdigest(part, own) - (1 << 63), id_, place, own, a, b, part))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 8, kinds)], names)

    return rows.select("id", "place", "before", "low", "high", "bytes").mapInArrow(
        halve, "anchor long, around long, id long, place long, before int, low int, high int, bytes binary")


def lengthened(rows: DataFrame, length: int, most: int) -> DataFrame:
    """The repeated spans of surroundings (anchor, id, place, before, bytes) whose anchors have too many for
    one task. Each step halves the strings an anchor stands for, so a few steps are enough for any number."""
    rows = rows.select("*", F.lit(0).alias("low"), F.lit(length - ANCHOR).alias("high"))
    spans = None
    while not rows.isEmpty():
        parts = stored(halves(rows, length), "halves")
        different = parts.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("id", "place")).alias("first"))
        sizes = stored(different.groupBy("anchor").agg(F.count("*").alias("different"), F.max("n").alias("n")), "sizes")
        different = stored(different.join(sizes.where("different > 1 or n > 1").select("anchor", "different"), "anchor"), "different")
        whole = parts.join(different.where("n > 1").select("anchor", "around"), ["anchor", "around"]).where(F.length("bytes") >= length).select(
            "id", (F.col("place") - F.col("before")).alias("start"), (F.col("place") - F.col("before") + F.length("bytes")).alias("stop"))
        one = parts.join(different.where("different > 1").select("anchor", "around", "different", "first.id", "first.place"), ["anchor", "around", "id", "place"])
        found = whole.union(compared(one.where(F.col("different") <= most).select("anchor", "id", "place", "before", "bytes"), length))
        spans = found if spans is None else spans.union(found)
        rows = one.where(F.col("different") > most)
    return spans


def without_spans(documents: DataFrame) -> DataFrame:
    """The result for each document (id, packed text, spans)."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            row, spans = flattened(batch.column(2))
            row, start, stop = merged(row, spans.field(0).to_numpy(), spans.field(1).to_numpy())
            cuts = np.searchsorted(row, np.arange(batch.num_rows + 1)).tolist()
            start, stop = start.tolist(), stop.tolist()
            for text, first, last in zip(batch.column(1), cuts, cuts[1:]):
                text, kept, end, runs = unpack(text.as_py()), [], 0, last - first
                for i in range(first, last):
                    kept.append(text[end : start[i]])
                    end = stop[i]
                kept = b"".join([*kept, text[end:]])
                out.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds))],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return documents.mapInArrow(remove, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH,
                   most_different: int = MOST_DIFFERENT) -> DataFrame:
    """One row for each document: its id, ``n_bytes`` of its text in UTF-8, ``n_removed``, ``n_spans``
    (runs of removed bytes), the ``kept`` bytes and their ``kept_sha256``.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else, in the same
    document or another. Null and empty texts have no bytes. Ids must be different whole numbers; where
    rows share an id, each loses what any of them would, and a text with a null id is kept as it is.
    ``most_different`` surroundings of one anchor are compared in one task; results don't depend on it.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be greater than {ANCHOR}")
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    every = stored(occurrences(docs.where("id is not null"), length), "occurrences")
    twice = every.groupBy("anchor").agg(F.count("*").alias("n"), F.min("around").alias("least"), F.max("around").alias("most")).where("n > 1").select(
        "anchor", (F.col("least") < F.col("most")).alias("differ"))
    found = stored(every.join(twice, "anchor"), "anchors")
    different = stored(found.groupBy("anchor", "around", "differ").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "place", "before", "after")).alias("first")), "surroundings")
    whole = found.join(different.where("n > 1").select("anchor", "around"), ["anchor", "around"]).where(F.col("before") + F.col("after") >= length).select(
        "id", (F.col("place") - F.col("before")).alias("start"), (F.col("place") + F.col("after")).alias("stop"))
    unclear = stored(different.where("differ").groupBy("anchor").agg(F.min("n").alias("n"), F.count("*").alias("different")).where("n = 1").select(
        "anchor", (F.col("different") > most_different).alias("many")), "unclear")
    texts = docs.select("id", packed(F.col("text")).alias("packed"))

    def around(anchors: DataFrame) -> DataFrame:
        listed = different.where("differ").join(anchors.select("anchor"), "anchor").groupBy("first.id").agg(
            F.collect_list(F.struct("anchor", "first.place", "first.before", "first.after")).alias("places"))
        return surroundings(texts.join(listed, "id").select("id", "packed", "places"))

    single = compared(around(unclear.where("not many")), length)
    if not unclear.where("many").isEmpty():
        single = single.union(lengthened(stored(around(unclear.where("many")), "surroundings"), length, most_different))
    spans = stored(whole.union(single).groupBy("id").agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "spans")
    return without_spans(texts.join(spans, "id", "left").select("id", "packed", "spans")).withColumnRenamed("id", id_column)

"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the text's word shingles.
Two fingerprints are linked where at most MAX_BITS bits differ. Such a pair agrees on one of four
16-bit bands, and within the other 48 bits on one of four 12-bit pieces, so each fingerprint goes to 16
shards, and linked pairs meet in one of them. Each shard has a BK-tree: a child hangs at its integer
distance from its parent, and a search follows only the edges within the radius. The trees are built
and searched where their fingerprints are; no task gets the fingerprints of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdspark.llm import words
from herdspark.llm.components import components
from herdspark.llm.store import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def single_spaced(block: words.Block) -> words.Block:
    """The block with one space for each run of white space."""
    white = words.WHITE_SPACE[block.data]
    keep = np.ones(len(white), bool)
    keep[1:] = ~(white[1:] & white[:-1])
    ends = np.concatenate(([0], np.cumsum(keep)))
    return words.Block(block.first, np.where(white, np.uint8(32), block.data)[keep], ends[block.offsets])


def block_fingerprints(block: words.Block, length: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text of the block; 0 where it has no words."""
    found = words.find_words(single_spaced(block), lower=True)
    sizes = np.diff(found.first)
    shingles = np.where(sizes > 0, np.maximum(sizes - length + 1, 1), 0)
    ends = np.cumsum(shingles)
    first = np.repeat(found.first[:-1] - ends + shingles, shingles) + np.arange(shingles.sum())
    last = np.minimum(first + length, np.repeat(found.first[1:], shingles)) - 1
    data, digest = found.data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(found.start[first].tolist(), found.stop[last].tolist())), np.uint64, len(first))
    out = np.zeros(len(sizes), np.uint64)
    some = np.flatnonzero(shingles)
    if len(some):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, (ends - shingles)[some], axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * ones > shingles[some, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def fingerprint(text: Column, length: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text's words in lower case, as a signed 64-bit number; 0 without words."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = [block_fingerprints(b, length) for b in words.blocks(texts)]
        return pa.array(np.concatenate(found).view(np.int64) if found else [], pa.int64())

    return of(text)


class BKTree:
    """Numbers by Hamming distance. A node is [number, {distance: child}]."""

    def __init__(self):
        self.root: list | None = None

    def near(self, number: int, radius: int) -> list[int]:
        found, waiting = [], [self.root] if self.root else []
        while waiting:
            other, children = waiting.pop()
            distance = (number ^ other).bit_count()
            if distance <= radius:
                found.append(other)
            waiting += [child for d, child in children.items() if distance - radius <= d <= distance + radius]
        return found

    def add(self, number: int) -> None:
        if not self.root:
            self.root = [number, {}]
            return
        node = self.root
        while distance := (number ^ node[0]).bit_count():
            if distance not in node[1]:
                node[1][distance] = [number, {}]
                return
            node = node[1][distance]


def shard_links(numbers: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect what is within ``radius`` of each other, at most one for each number."""
    tree, parent, links = BKTree(), {}, []

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for number in numbers:
        parent[number] = number
        for other in tree.near(number, radius):
            if (a := top(number)) != (b := top(other)):
                parent[a] = b
                links.append((number, other))
        tree.add(number)
    return links


def shard_keys(number: Column) -> Column:
    """The 16 shards of a fingerprint: a 16-bit band, and 12 of the other 48 bits."""
    keys = []
    for band in range(4):
        value = F.shiftrightunsigned(number, 16 * band).bitwiseAND(0xFFFF)
        low = number.bitwiseAND((1 << 16 * band) - 1)
        high = F.shiftleft(F.shiftrightunsigned(F.shiftrightunsigned(number, 16 * band), 16), 16 * band)
        rest = high.bitwiseOR(low)
        keys += [F.lit((band * 4 + piece) << 28) + F.shiftleft(value, 12) + F.shiftrightunsigned(rest, 12 * piece).bitwiseAND(0xFFF)
                 for piece in range(4)]
    return F.array(*[k.cast("long") for k in keys])


def fingerprint_links(numbers: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect every two of the distinct ``fingerprint`` values that differ in at
    most ``max_bits`` (3 at most) bits, directly or over others."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3: shards are made for pairs that differ in at most 3 bits")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = pa.table({"shard": pa.array([], pa.int64()), "fingerprint": pa.array([], pa.int64())})

        def links(shards: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
            large = np.flatnonzero(np.diff(cuts) > 1)
            found = [x for i in large for x in shard_links(numbers[cuts[i] : cuts[i + 1]].tolist(), max_bits)]
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            kept = pa.concat_tables([kept, pa.table(batch)])
            shards = kept["shard"].to_numpy()
            whole = int(np.searchsorted(shards, shards[-1]))  # the last shard may go on in the next batch
            if whole:
                yield links(shards[:whole], kept["fingerprint"].to_numpy()[:whole].view(np.uint64))
                kept = kept.slice(whole)
        yield links(kept["shard"].to_numpy(), kept["fingerprint"].to_numpy().view(np.uint64))

    return (numbers.select(F.explode(shard_keys(F.col("fingerprint"))).alias("shard"), "fingerprint")
            .repartition("shard").sortWithinPartitions("shard", "fingerprint").mapInArrow(search, "a long, b long"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    length: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row for each document: its id, ``fingerprint`` and ``component_id``, the smallest id among
    the documents that it is linked to, directly or over others.

    Null and empty texts have fingerprint 0 and are linked like any other. Equal fingerprints count
    once in the search, so large groups of copies cost no more than one text. A null id is never a
    component's id unless all of its ids are null.
    """
    marked = stored(documents.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), length).alias("fingerprint")), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("least"))
    found = components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    grouped = stored(distinct.join(found, distinct["fingerprint"] == found["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")), "groups")
    ids = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    by_number = grouped.join(ids, "component").select("fingerprint", "component_id")
    return marked.join(by_number, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")

"""Token ids of a corpus as compressed, searchable files.

Documents are dealt to ranges of their ids, encoded in order and packed into shards of a bounded
number of tokens. A shard is one wavelet matrix: any token can be read, counted or looked up in the
compressed file (see ``wavelet``). The files' bytes are a column of a Parquet table, which any store
that Spark can write to can hold, with the documents' ids and lengths beside them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from herdspark.llm import words
from herdspark.llm.wavelet import WaveletMatrix

END_ID = 2
#: A shard ends with the document that brings it to this many tokens.
SHARD_TOKENS = 1 << 22
#: A worker forgets what it has encoded after so many different pieces.
MOST_ENTRIES = 1 << 21


#: Kinds of bytes. Between two different kinds other than JOINED the tokenizer splits in any case; it
#: may join the rest (apostrophes, special tokens' bars, non-ASCII characters) to what stands beside it.
LETTER, DIGIT, SIGN, JOINED, WHITE = range(5)
KINDS = np.array([
    WHITE if words.WHITE_SPACE[x] else JOINED if x > 126 or x < 32 or chr(x) in "'|" else
    LETTER if chr(x).isalpha() else DIGIT if chr(x).isdigit() else SIGN for x in range(256)], np.uint8)


def find_pieces(block: words.Block) -> words.Words:
    """The parts of the texts that the tokenizer encodes independently of each other."""
    data, offsets = block.data, block.offsets
    kinds = KINDS[data]
    cut = np.ones(len(data) + 1, bool)
    before, after = kinds[:-1], kinds[1:]
    cut[1:-1] = (before != after) & (before != JOINED) & (after != JOINED) | (before == WHITE) | (after == WHITE)
    cut[offsets] = True
    start = np.flatnonzero(cut[:-1] & (kinds != WHITE))
    stop = np.flatnonzero(cut[1:] & (kinds != WHITE)) + 1
    special = b"<|" in data.tobytes()  # in capitals these are no special tokens
    return words.Words(data if special else words.LOWER[data], start, stop, np.searchsorted(start, offsets))


class Encoder:
    """Encodes each different piece of text once. The ids of a text are those of its pieces, one after
    the other: the tokenizer puts letters in lower case, drops white space and never joins letters,
    digits and signs in one token."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.bits = max(2, (self.tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length())
        self.kind = np.uint16 if self.bits <= 16 else np.uint32
        self.forget()

    def forget(self) -> None:
        """Entry k has ids[ends[k]:ends[k + 1]]; the end id is entry 0."""
        self.ids, self.ends, self.known = np.array([END_ID], self.kind), np.array([0, 1]), words.Remembered()

    def ids_of(self, pieces: list[str]) -> list[list[int]]:
        """Plain letters are passed to the vocabulary's merges at once, without the steps before them."""
        merges = self.tokenizer.model.tokenize
        out = [[t.id for t in merges(x)] if x.isascii() and x.isalpha() and x.islower() else None for x in pieces]
        rest = [i for i, x in enumerate(out) if x is None]
        for i, encoded in zip(rest, self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False)):
            out[i] = encoded.ids
        return out

    def entries_of(self, found: words.Words) -> np.ndarray:
        hashes = words.word_hashes(found)
        entries, missing = self.known.look_up(hashes)
        if len(missing):
            unique, example, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            data = found.data.tobytes()
            example = missing[example]
            new = self.ids_of([data[a:b].decode() for a, b in zip(found.start[example].tolist(), found.stop[example].tolist())])
            rows = np.arange(len(new)) + len(self.ends) - 1
            self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(new), self.kind)))
            self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, new), np.int64))))
            entries[missing] = rows[which]
            self.known.remember(unique, rows)
        return entries

    def encode(self, block: words.Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts with an end id after each, and each text's number of ids."""
        if len(self.ends) > MOST_ENTRIES:
            self.forget()
        found = find_pieces(block)
        entries = np.insert(self.entries_of(found), found.first[1:], 0)
        begin, end = self.ends[entries], self.ends[entries + 1]
        done = np.cumsum(end - begin)
        ids = self.ids[np.repeat(end - done, end - begin) + np.arange(done[-1])]
        last = found.first[1:] + np.arange(len(found.first) - 1)
        return ids, np.diff(done[last], prepend=0)


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Encoder:
    """Kept by a worker from task to task."""
    return Encoder(tokenizer_json)


def write_tokens(documents: DataFrame, path: str, tokenizer_json: str, id_column: str = "doc_id",
                 text_column: str = "text", shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every whole text, add END_ID to each and write the ids in ascending order of the
    document ids to shards below ``path``.

    A null text is an empty one: its only token is END_ID. A null id comes first; repeated ids are
    written as often as they occur. ``tokenizer_json`` is the content of a tokenizer file whose splits
    never cross white space.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, doc_ids, ids, sizes, tokens = encoder(tokenizer_json), 0, [], [], [], 0

        def flush() -> pa.RecordBatch:
            content = WaveletMatrix.build(np.concatenate(ids), encode.bits).to_bytes()
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([tokens], pa.int64()), pa.array([pa.concat_arrays(doc_ids).to_pylist()], pa.list_(pa.int64())),
                pa.array([np.concatenate(sizes)], pa.list_(pa.int64())), pa.array([content], pa.binary()),
            ], ["shard", "n_tokens", "doc_ids", "sizes", "content"])

        for batch in batches:
            for block in words.blocks(batch.column(1)):
                new, lengths = encode.encode(block)
                doc_ids.append(batch.column(0).slice(block.first, len(lengths)))
                ids.append(new)
                sizes.append(lengths)
                tokens += len(new)
                if tokens >= shard_tokens:
                    yield flush()
                    shard, doc_ids, ids, sizes, tokens = shard + 1, [], [], [], 0
        if ids:
            yield flush()

    (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(pack, "shard int, n_tokens long, doc_ids array<long>, sizes array<long>, content binary")
     .withColumn("part", F.spark_partition_id()).write.parquet(path))


def read_tokens(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """One row for each document in the files: its id, where its ids start among all, how many there
    are and their CRC-32 as little-endian 32-bit numbers."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for earlier, doc_ids, sizes, content in zip(*batch.columns):
                ids = WaveletMatrix.from_bytes(content.as_py()).to_array().astype("<u4").data
                lengths = sizes.values.to_numpy()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays([
                    doc_ids.values, pa.array(starts + earlier.as_py()), pa.array(lengths),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64()),
                ], ["id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.parquet(path)
    up_to_here = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(up_to_here), F.lit(0)).alias("before_part"))
    in_part = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "shard", F.coalesce(F.sum("n_tokens").over(in_part), F.lit(0)).alias("in_part")).join(parts, "part")
    placed = files.join(starts, ["part", "shard"]).select((F.col("before_part") + F.col("in_part")).alias("earlier"), "doc_ids", "sizes", "content")
    return placed.mapInArrow(unpack, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_column)

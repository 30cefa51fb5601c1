"""Mixing sources to target weights by Sainte-Laguë apportionment, with DataFrame operations only.

The mix consists of blocks of equal length. Each source has a target, its documents are dealt to shards,
and the blocks go to the shards one after the other, each to the highest quotient target / (2k - 1) of a
shard that would get its k-th block. Within a shard documents are laid end to end in a seeded order, and
its blocks are taken from the start; where they outrun the shard, it is read a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdspark.llm.store import numbered, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
#: No document is taken more often.
MOST_TIMES = 2
BLOCK_WORDS = 32
#: Documents of a source for each of its shards.
SHARD_DOCUMENTS = 1000
SEED = 17


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most_times: float = MOST_TIMES) -> DataFrame:
    """Add ``target`` to one row for each source (``source_key``, ``source_size``).

    Sources in the order of their keys have the weights in turn and share ``share`` times the size of
    all. A target stops at ``most_times`` the source's size; what is over goes to the others by weight,
    until none is above."""
    turns = F.array(*[F.lit(float(w)) for w in weights])
    limit = most_times * F.col("source_size")
    placed = stored(numbered(sources, [F.col("source_key") == "", "source_key"], "place").withColumn(
        "weight", F.get(turns, (F.col("place") % len(weights)).cast("int"))).drop("place"), "sources")
    total = share * (placed.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, None
    while True:  # each round finds at least one more source at its limit
        full = F.col("weight") * level >= limit
        n, given, rest = placed.agg(F.count(F.when(full, 1)), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if n == before or not rest:
            return placed.withColumn("target", F.least(F.col("weight") * level, limit))
        before, level = n, (total - (given or 0)) / rest


def apportioned(parties: DataFrame, votes: Column, seats: int, order: Sequence[str]) -> DataFrame:
    """Add ``quota`` to each party: its part of the ``seats`` by the method of Sainte-Laguë.

    Rounding votes / d gives each party a sure number of seats for one divisor d and a greatest possible
    one for another; the difference is at most twice the number of parties. Only those seats are put
    in order. Equal quotients go by ``order``."""
    parties = stored(parties.withColumn("votes", votes), "parties")
    n, total = parties.agg(F.count("*"), F.sum("votes")).first()
    if not total or seats <= 0:
        return parties.withColumn("quota", F.lit(0).cast("long")).drop("votes")
    rounded = lambda places: F.floor(F.col("votes") * (max(places, 0) / total) + 0.5)
    bounds = stored(parties.withColumn("sure", rounded(seats - n / 2)).withColumn("most", rounded(seats + n / 2)), "bounds")
    open_seats = bounds.where("most > sure").select(*order, "votes", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))).alias("seat"))
    ranked = numbered(open_seats.withColumn("quotient", F.col("votes") / (2 * F.col("seat") - 1)), [F.desc("quotient"), *order, "seat"], "place")
    left = seats - bounds.agg(F.sum("sure")).first()[0]
    won = ranked.where(F.col("place") < left).groupBy(*order).agg(F.count("*").alias("won"))
    return bounds.join(won, list(order), "left").withColumn("quota", F.col("sure") + F.coalesce("won", F.lit(0))).drop("votes", "sure", "most", "won")


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_times: int = MOST_TIMES,
                block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """One row for each document: its id, ``size`` in words, ``source_size``, ``target`` (both of its
    source) and ``taken``, the words that the mix takes from it, repeats counted.

    A null text has size 0, so nothing is taken from it; a null source is a source of its own, the last.
    Rows that are equal in id and text stand side by side in the order and may share what is taken.
    """
    sized = stored(documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")).alias("source_key"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), id_column).alias("lot")), "sizes")
    sources = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = stored(source_targets(sources, weights, share, most_times).withColumn(
        "shards", F.ceil(F.col("documents") / SHARD_DOCUMENTS)).select("source_key", "source_size", "target", "shards"), "targets")
    dealt = sized.join(targets, "source_key").withColumn("shard", F.pmod(F.xxhash64("lot", "size"), "shards"))
    shards = dealt.groupBy("source_key", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    seats = round((targets.agg(F.sum("target")).first()[0] or 0) / block_words)
    quotas = apportioned(shards, F.when(F.col("source_size") > 0, F.col("target") * F.col("shard_size") / F.col("source_size")).otherwise(0.0),
                         seats, ["source_key", "shard"])
    words = F.least(F.col("quota") * block_words, F.col("shard_size") * most_times)
    planned = quotas.where("shard_size > 0").select(
        "source_key", "shard", F.floor(words / F.col("shard_size")).alias("passes"), (words % F.col("shard_size")).alias("rest"))
    earlier = F.sum("size").over(Window.partitionBy("source_key", "shard").orderBy("lot", "id", "size").rowsBetween(Window.unboundedPreceding, -1))
    partly = F.least(F.greatest(F.col("rest") - F.coalesce("earlier", F.lit(0)), F.lit(0)), F.col("size"))
    return (dealt.withColumn("earlier", earlier).join(planned, ["source_key", "shard"], "left")
            .select(F.col("id").alias(id_column), "size", "source_size", "target",
                    F.coalesce(F.col("size") * F.col("passes") + partly, F.lit(0)).cast("long").alias("taken")))

"""Places of the elements of a very long linked list, found without following it from its start.

Tasks join elements that follow each other and lie in the same batch of rows to chains, so only chains are
left to be ordered. First rows that probably follow each other are brought together; after that, random
pairs of neighbours are joined until few chains are left, whose order one task finds. Then places are handed
back from chains to their elements.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herdspark.llm.store import stored

#: So many chains are ordered by one task.
FEW = 50_000
#: Running totals are first taken within so many places.
BLOCK = 4096
#: ``head`` is the first element of the chain, ``offset`` how many elements are before this one. Heads
#: also have the chain's ``size`` and the element ``next`` to its last one.
CHAINED = "item long, head long, offset long, next long, size long"


def chains(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Joins elements (item, next, size) whose next one is in the batch too."""
    item, size = batch["item"].to_numpy(), batch["size"].to_numpy()
    follower = batch["next"].fill_null(-1).to_numpy(zero_copy_only=False)
    order = np.argsort(item)
    place = np.minimum(np.searchsorted(item, follower, sorter=order), max(len(item) - 1, 0))
    to = order[place] if len(item) else place
    here = item[to] == follower
    head, offset = np.arange(len(item)), np.zeros(len(item), np.int64)
    head[to[here]], offset[to[here]] = np.flatnonzero(here), size[here]
    while (head[head] != head).any():
        offset, head = offset + offset[head], head[head]
    ends = np.flatnonzero(~here)  # the last element of each chain
    after, total = np.full(len(item), -1), np.zeros(len(item), np.int64)
    after[head[ends]], total[head[ends]] = follower[ends], offset[ends] + size[ends]
    return pa.record_batch([item, item[head], offset, pa.array(after, mask=after < 0), total], ["item", "head", "offset", "next", "size"])


def joined_nearby(elements: DataFrame, near: Column) -> DataFrame:
    """Chains of elements for which ``near`` is equal or that came into one batch by chance."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(chains, batches)

    return elements.select("item", "next", "size", near.alias("near")).repartition("near").sortWithinPartitions("near", "item").mapInArrow(join, CHAINED)


def joined_in_pairs(elements: DataFrame, draw: int) -> DataFrame:
    """Chains of at most two elements: one that drew heads takes in a next one that drew tails."""
    tails = lambda c: F.xxhash64(F.lit(draw), c) % 2 == 0
    takes = F.coalesce(~tails(F.col("item")) & tails(F.col("next")) & F.col("next").isNotNull(), F.lit(False))
    taking = elements.where(takes).select(F.col("item").alias("taker"), F.col("next").alias("item"), F.col("size").alias("taker_size"))
    row = lambda *columns: F.struct(*(F.col(c) if isinstance(c, str) else c for c in columns))
    none = F.lit(None).cast("long")
    both = F.array(row("taker", "taker", F.lit(0).cast("long"), "next", F.col("taker_size") + F.col("size")), row("item", "taker", "taker_size", none, none))
    alone = F.array(row("item", "item", F.lit(0).cast("long"), "next", "size"))
    names = f"array<struct<{CHAINED.replace(' long', ':long')}>>"
    return elements.where(~takes).join(taking, "item", "left").select(
        F.inline(F.when(F.col("taker").isNotNull(), both.cast(names)).otherwise(alone.cast(names))))


def places(elements: DataFrame, near: list[Column], few: int = FEW) -> DataFrame:
    """The place, from 0, of each ``item`` in the list in which ``next`` follows it (null after the last).

    Items are different whole numbers from 0. ``near`` says for each of the first rounds which rows may follow each other;
    it decides the speed, never the result.
    """
    elements = elements.withColumn("size", F.lit(1).cast("long"))
    rounds: list[DataFrame] = []
    while len(rounds) < len(near) or elements.count() > few:
        done = len(rounds)
        rounds.append(stored(joined_nearby(elements, near[done]) if done < len(near) else joined_in_pairs(elements, done), "chains"))
        elements = rounds[-1].where("item = head").select("item", "next", "size")

    def order(rows: pa.Table) -> pa.Table:
        found = chains(rows.combine_chunks().to_batches()[0])
        return pa.table({"head": found["item"], "place": found["offset"]})

    found = elements.groupBy().applyInArrow(order, "head long, place long")
    for chained in reversed(rounds):
        found = chained.join(found, "head").select(F.col("item").alias("head"), (F.col("place") + F.col("offset")).alias("place"))
    return found.withColumnRenamed("head", "item")


def running(rows: DataFrame, group: list[str], place: str, columns: list[str], total: Callable[[str], Column] = F.sum,
            add: Callable[[Column, Column], Column] = lambda a, b: a + b) -> DataFrame:
    """Replaces ``columns`` by their running totals over the places, whole numbers without gaps, of each group.

    Totals are taken within blocks of places, then over the blocks before, so a group may have any size.
    """
    rows = rows.withColumn("block", F.floor(F.col(place) / BLOCK))
    before = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy(*group, "block").agg(*[total(c).alias(c) for c in columns])
               .select(*group, "block", *[total(c).over(before).alias(f"{c}_before") for c in columns]).where("block > 0"))
    inside = Window.partitionBy(*group, "block").orderBy(place).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.join(earlier, [*group, "block"], "left")
            .withColumns({c: add(total(c).over(inside), F.coalesce(f"{c}_before", F.lit(0))) for c in columns})
            .drop("block", *[f"{c}_before" for c in columns]))

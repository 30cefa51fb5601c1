"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

A node stands for the same first turns of one or more conversations. Totals of subtrees come from a tour
around the trie: an arc enters each node and another one leaves it, after all arcs of its subtree. Once
the arcs' places in the tour are known, a subtree's total is the difference of two running totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdspark.llm import tours
from herdspark.llm.store import numbered, stored

#: Rows in order are joined by blocks of so many, so that no key has more rows.
BLOCK = 4096
KEY = ["key_a", "key_b"]
PARENT = ["parent_a", "parent_b"]


def blocks(first: str, last: str):
    """One row for each block of places from ``first`` to ``last``."""
    return F.explode(F.sequence(F.floor(F.col(first) / BLOCK), F.floor(F.col(last) / BLOCK)))


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn (conv, turn, a, b, chars) with its ``depth`` from 1, whether it is the last one (``ends``), and
    keys of its conversation up to and before it.

    The key of some turns is the exclusive or of a hash of each with its depth: 128 bits in two columns.
    """
    placed = stored(numbered(turns, ["conv", "turn", "a", "b"], "place"), "turns")
    spans = placed.groupBy("conv").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    rows = (placed.withColumn("block", F.floor(F.col("place") / BLOCK)).join(spans.withColumn("block", blocks("first", "last")), ["conv", "block"])
            .select("conv", "chars", (F.col("place") - F.col("first") + 1).alias("depth"), (F.col("place") == F.col("last")).alias("ends"), "a", "b"))
    own = {"own_a": F.xxhash64("a", "depth"), "own_b": F.xxhash64("b", "depth")}
    rows = rows.withColumns(own).withColumns({"key_a": F.col("own_a"), "key_b": F.col("own_b")}).drop("a", "b")
    rows = tours.running(rows, ["conv"], "depth", KEY, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    return rows.withColumns({p: F.col(k).bitwiseXOR(F.col(o)) for p, k, o in zip(PARENT, KEY, own)}).drop(*own)


def digests(ends: DataFrame) -> DataFrame:
    """For each key the SHA-256 of its conversations' numbers, ascending and joined by commas.

    Numbers are joined in blocks first; the task that has a key reads its blocks in order, one at a time.
    """
    texts = (ends.groupBy(*KEY, F.floor(F.col("conv") / BLOCK).alias("block")).agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("text"))
             .repartition(*KEY).sortWithinPartitions(*KEY, "block"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda: pa.record_batch([[now[0]], [now[1]], [state.hexdigest()]], [*KEY, "ends_sha256"])
        now, state = None, None
        for batch in batches:
            for a, b, text in zip(*(batch[c].to_pylist() for c in (*KEY, "text"))):
                if (a, b) == now:
                    state.update(b"," + text.encode())
                else:
                    if now:
                        yield row()
                    now, state = (a, b), hashlib.sha256(text.encode())
        if now:
            yield row()

    return texts.mapInArrow(digest, "key_a long, key_b long, ends_sha256 string")


def nodes_of(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie's nodes, numbered so that children of one node follow each other by their smallest member."""
    root = conversations.agg(F.count("*").alias("n_convs"), F.min("conv").alias("conv")).where("n_convs > 0").select(
        *[F.lit(0).cast("long").alias(c) for c in (*KEY, "depth", "chars")], "n_convs", "conv", *[F.lit(None).cast("long").alias(c) for c in PARENT])
    others = rows.groupBy(*KEY).agg(F.min("depth").alias("depth"), F.max("chars").cast("long").alias("chars"), F.count("*").alias("n_convs"), F.min("conv").alias("conv"),
                                    *[F.min(p).alias(p) for p in PARENT])
    return stored(numbered(root.unionByName(others), [*PARENT, "conv"], "node"), "nodes")


def linked(nodes: DataFrame) -> DataFrame:
    """Adds each node's number of children, its first child, and its parent with the parent's last child."""
    families = nodes.where("depth > 0").groupBy(*PARENT).agg(F.min("node").alias("first_child"), F.max("node").alias("last_child"), F.count("*").alias("n_children"))
    nodes = nodes.join(families.withColumnsRenamed(dict(zip(PARENT, KEY))), KEY, "left").fillna(0, ["n_children"])
    parents = nodes.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv").alias("parent_conv"), F.col("last_child").alias("last_sibling"), *[F.col(k).alias(p) for k, p in zip(KEY, PARENT)],
        blocks("first_child", "last_child").alias("block"))
    return stored(nodes.drop("last_child").withColumn("block", F.floor(F.col("node") / BLOCK)).join(parents, [*PARENT, "block"], "left").drop("block", *PARENT), "trie")


def subtree_totals(trie: DataFrame, few: int = tours.FEW) -> DataFrame:
    """(node, n_leaves, saved): totals over each node's subtree, its top included."""
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    after = F.when(F.col("node") < F.col("last_sibling"), enter + 2).otherwise(F.col("parent") * 2 + 1)
    near = F.xxhash64("conv", F.floor(F.col("depth") / BLOCK)).alias("path")  # nodes with one smallest member are a path
    arcs = trie.select(near, F.inline(F.array(
        F.struct(enter.alias("item"), F.coalesce(F.col("first_child") * 2, leave).alias("next")), F.struct(leave.alias("item"), after.alias("next")))))
    tour = tours.places(arcs, [F.col("path"), F.floor(F.col("item") / BLOCK)], few)
    values = trie.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    enters = F.col("item") % 2 == 0
    columns = ["n_leaves", "saved"]
    rows = stored(tour.withColumn("node", F.floor(F.col("item") / 2)).join(values, "node").select(
        "node", "place", enters.alias("enters"), F.lit(0).alias("tour"), *[F.when(enters, F.col(c)).otherwise(0).alias(c) for c in columns], *[F.col(c).alias(f"own_{c}") for c in columns]), "tour")
    totals = tours.running(rows, ["tour"], "place", columns)
    return totals.groupBy("node").agg(*[F.sum(F.when(F.col("enters"), F.col(f"own_{c}") - F.col(c)).otherwise(F.col(c))).alias(c) for c in columns])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                text_column: str = "text", few: int = tours.FEW) -> DataFrame:
    """A row for each different beginning of the conversations, also for the empty one:

    * ``conv_id``, the smallest conversation that begins so, and ``depth``, the beginning's number of turns;
    * ``parent_conv_id``, the smallest one of the beginning without its last turn (null for the empty one);
    * ``n_convs``, how many conversations begin so, ``n_children``, how many different turns follow;
    * ``n_leaves``, how many beginnings in the subtree are continued by none;
    * ``saved_tokens``, the characters saved in the subtree if each beginning is kept once;
    * ``ends_sha256``, a digest of the conversations that have no further turn.

    ``conversations`` may name conversations without turns in ``conv_column``. Turns are ordered by
    ``turn_column``, null first and equal ones by a hash of their content; repeated rows are turns of their own. A null role
    or text counts as empty; rows without a conversation are left out. Without any conversation there is no row.
    Beginnings are told apart by 128 bits of hashes.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    slim = turns.where(F.col(conv_column).isNotNull()).select(
        F.col(conv_column).cast("long").alias("conv"), F.col(turn_column).alias("turn"), F.length(text).alias("chars"),
        *[F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in enumerate("ab")])
    rows = stored(prefixes(slim), "prefixes")
    known = rows.where("depth = 1").select("conv")
    if conversations is not None:
        known = known.union(conversations.select(F.col(conv_column).cast("long")).dropna()).distinct()
    trie = linked(nodes_of(rows, known))
    silent = known.join(rows.where("depth = 1"), "conv", "left_anti").select(*[F.lit(0).cast("long").alias(k) for k in KEY], "conv")
    ends = digests(rows.where("ends").select(*KEY, "conv").union(silent))
    return trie.join(subtree_totals(trie, few), "node").join(ends, KEY, "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))

"""The operators as stages of a pipeline over documents: each takes (spark, docs, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdspark.llm import decontamination, mixing, queries, simhash, tokens, toxicity
from herdspark.llm.store import new_folder


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    score = toxicity.toxicity(F.col("text"), queries.toxicity_model(spark, folder))
    return docs.where(score < 0.5)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    found = simhash.near_duplicates(docs)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    for _, benchmark in decontamination.benchmarks(spark.read.parquet(f"{folder}/benchmark.parquet")):
        docs = docs.where(~decontamination.is_leaked(F.col("text"), benchmark))
    return docs


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it, to the nearest whole number; documents that share an
    id are taken alike."""
    found = mixing.mix_sources(docs).groupBy("doc_id").agg(
        F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("times")).where("times > 0")
    whole = docs.select(F.struct("*").alias("doc"))  # the documents may have columns of any name
    return whole.join(found, F.col("doc.doc_id").eqNullSafe(found["doc_id"])).select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in searchable files; returns where each document's ids are."""
    path = new_folder(spark, "tokens")
    tokens.write_tokens(docs, path, queries.tokenizer())
    return tokens.read_tokens(spark, path)

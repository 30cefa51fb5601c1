"""The corpus jobs over a folder of tables: each takes a session and the folder, returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdspark.llm import decontamination, embeddings, html, licenses, mixing, passages, search, simhash, substrings, tokens, toxicity, whitening
from herdspark.llm.store import new_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in each document, their places and how freely they permit reuse."""
    return licenses.scan_licenses(documents(spark, folder))


def tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer's file; by default one of the folder named in TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text("utf-8")


def encoded_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Writes every document's token ids to searchable files and reports, from the files, where each
    document's ids start, how many there are and their checksum."""
    path = new_folder(spark, "tokens")
    tokens.write_tokens(documents(spark, folder), path, tokenizer(tokenizer_file))
    return tokens.read_tokens(spark, path)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint in hex and the group of near copies it belongs to."""
    found = simhash.near_duplicates(documents(spark, folder))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return mixing.mix_sources(documents(spark, folder))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document's labels are kept from every model: a fifth of all, by a checksum of the id."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model | None:
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return toxicity.fit(*toxicity.sampled(documents(spark, folder), labels))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, by a model that has seen no held-out label."""
    score = toxicity.toxicity(F.col("text"), toxicity_model(spark, folder))
    return documents(spark, folder).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with up to a fifth of its words edited."""
    return decontamination.find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document keeps once passages of earlier documents are removed."""
    return substrings.remove_repeats(documents(spark, folder)).drop("kept_text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return html.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal embeddings within each label."""
    return embeddings.near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes each document keeps once strings that occur elsewhere are removed."""
    return passages.remove_repeats(documents(spark, folder)).drop("kept")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading components of each embedding, scaled to variance one. A deviation too great for a long is null."""
    found = whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def closest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    return search.top_matches(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)

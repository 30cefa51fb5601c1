"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and encode its documents.

Each stage takes (spark, docs, folder) and returns a DataFrame. All but the last return documents with
the columns they had. ``run`` writes every stage's result to the shared folder before the next begins,
so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdspark.llm import stages
from herdspark.llm.store import stored

STAGES = [
    ("toxicity", stages.without_toxic),
    ("near_duplicates", stages.without_near_copies),
    ("decontamination", stages.without_leaks),
    ("mixing", stages.mixed),
    ("tokens", stages.encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

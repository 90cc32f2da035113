"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous one. Results are materialized as Parquet in the
shared scratch directory, so losing an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillhouse.llm import queries
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.toxicity import score_toxicity
from tillhouse.runtime import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labels in ``sf_dir``.

    Retained rows are unchanged. Null and empty texts are kept, and duplicates score identically.
    """
    nested_df = docs.select(struct("*").alias("row"), "text")
    scored_df = score_toxicity(nested_df, queries.toxicity_model(spark, sf_dir))
    return scored_df.filter(col("score") < queries.TOXICITY_THRESHOLD).select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates, plus all rows with no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark item. Others, including null and empty texts, pass through."""
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by source weight, preserving their ids. Null counts as its own source."""
    return mix_sources(docs, queries.SOURCE_WEIGHTS, max_epochs=queries.MAX_EPOCHS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and slot to every row in the mix, including duplicates and null texts."""
    return queries.describe_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``sf_dir`` and return the shard manifest (empty if no documents)."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

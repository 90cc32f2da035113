"""Queries that run the corpus operators with standard parameters on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from tillhouse.llm.decontamination import find_leaks
from tillhouse.llm.html_text import extract_text
from tillhouse.llm.mixing import cyclic_weights, plan_mix
from tillhouse.llm.near_duplicates import near_duplicate_groups
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.repeated_lines import remove_repeated_lines
from tillhouse.llm.repeated_substrings import remove_repeated_substrings
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    fit_url_model,
    classify_urls,
    label_by_rules,
)

SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])
MAX_EPOCHS = 3
SHARDS = 16
# Hold out the labels of 20% of the documents to evaluate the toxicity model.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"
TOXICITY_THRESHOLD = 0.5
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix the size of the corpus."""
    mix_plan = plan_mix(
        read(spark, data_dir, "documents"), SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines, and runs of previously seen sentences of at least 20 words."""
    docs = read(spark, data_dir, "documents")
    deduplicated = remove_repeated_lines(
        docs, units=("line", "sentence"), min_words=20, all_lines=True
    )
    return deduplicated.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text) - octet_length(kept_text), 0)) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "removed_spans",
        "kept_text",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    train_labels = read(spark, data_dir, "labels").filter(~expr(HOLDOUT_CONDITION))
    return fit_toxicity(read(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    scored = score_toxicity(
        read(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        expr(HOLDOUT_CONDITION).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shards of roughly equal byte size."""
    return describe_shards(read(spark, data_dir, "documents"))


def describe_shards(docs: DataFrame) -> DataFrame:
    """Build the standard manifest. ``grown_shard`` is null because packing depends on all rows."""
    return assign_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "tokens",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report its best alignment, if any."""
    leaks = find_leaks(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    flattened = leaks.select("doc_id", "contaminated", "n_items", "leak.*")
    return flattened.fillna(0, ["score", "similarity"])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using a tree model trained on rule-labelled URLs."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    model = fit_url_model(label_by_rules(pages, URL_RULES))
    return classify_urls(pages, model, URL_RULES).drop("url")


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and summarise the result per document."""
    deduplicated = remove_repeated_substrings(
        read(spark, data_dir, "documents"), min_bytes=400
    )
    original_size = coalesce(octet_length("text"), lit(0)).cast("bigint")
    kept_bytes = coalesce("kept_bytes", lit(b""))
    return deduplicated.select(
        "doc_id",
        original_size.alias("n_bytes"),
        (original_size - length(kept_bytes)).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2(kept_bytes, 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its rendered layout."""
    return extract_text(read(spark, data_dir, "pages")).select("page_id", "url", "text")

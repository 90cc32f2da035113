"""URL filtering with explicit rules, falling back to gradient-boosted trees if no rule matches.

The model uses only the URL string: lengths, path depth, digit ratio, entropy, parameter counts,
and statistics for its suffixes (top-level domain and file extension). Features and predictions
are computed in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    log1p,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from tillhouse.operators.joins import column, lookup_all
from tillhouse.runtime import materialize

ALLOW, BLOCK = "allow", "block"
SUFFIXES = ("top_domain", "extension")
# Pseudo-count that smooths each suffix's block rate towards the overall rate.
SMOOTHING = 20


@dataclass(frozen=True)
class UrlModel:
    """The GBT model (``None`` unless both labels were seen) and the statistics for its features."""

    trees: GBTClassificationModel | None
    block_rate: float
    suffix_statistics: Mapping[str, DataFrame]


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, uppercase, uppercase.lower())


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def match_rule(url: Column, rules: Mapping[str, str]) -> Column:
    """Return the longest matching ``host/path`` rule, preferring block rules on ties.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path.
    """
    host = concat(lit("."), extract_host(url))
    path = extract_path(url)
    matched_rule = when(lit(False), lit(""))
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        rule_host, slash, rule_path = rule.partition("/")
        is_match = host.endswith(f".{rule_host}") & path.startswith(slash + rule_path)
        matched_rule = matched_rule.when(is_match, rule)
    return matched_rule


def label_by_rules(
    pages: DataFrame, rules: Mapping[str, str], url_col: str = "url"
) -> DataFrame:
    """Return each page's ``url`` and its ``blocked`` label, which is null if no rule matches."""
    rule = match_rule(column(url_col), rules)
    return pages.select(
        column(url_col).alias("url"), _is_blocking_rule(rule, rules).alias("blocked")
    )


def fit_url_model(
    labelled_df: DataFrame,
    sample_rows: int = 20_000,
    trees: int = 12,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Fit the URL classifier on ``url`` and ``blocked`` columns, ignoring unlabelled rows.

    Suffix statistics use all labelled rows. The trees are trained on a seeded sample of at most
    ``sample_rows`` distinct rows. Unless both labels are present, every URL is scored with the
    overall block rate, which is 0 if there are no labels.
    """
    examples_df = materialize(
        labelled_df.filter("blocked IS NOT NULL")
        .groupBy(
            coalesce("url", lit("")).alias("url"), expr("double(blocked) AS label")
        )
        .agg(F.count("*").alias("urls"))
    )
    blocked_count = F.sum(expr("label * urls"))
    url_count = F.sum("urls")
    block_rate = examples_df.agg(blocked_count / url_count).first()[0] or 0.0
    suffix_features = array(
        (blocked_count + SMOOTHING * block_rate) / (url_count + SMOOTHING),
        log1p(url_count),
    )
    suffix_stats = {
        suffix: materialize(
            _with_url_parts(examples_df)
            .groupBy(suffix)
            .agg(suffix_features.alias(f"of_{suffix}"))
        )
        for suffix in SUFFIXES
    }
    model = UrlModel(None, block_rate, suffix_stats)
    if block_rate in (0, 1):
        return model
    sort_keys = [xxhash64("url", lit(seed)), "url", "label"]
    sample_df = _with_features(
        materialize(examples_df.orderBy(*sort_keys).limit(sample_rows)), model
    )
    # Sort the bounded sample in one partition so the trees do not depend on input partitioning.
    sample_df = (
        sample_df.repartition(1)
        .sortWithinPartitions(*sort_keys)
        .select("features", "label")
    )
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=seed
    )
    return UrlModel(classifier.fit(materialize(sample_df)), block_rate, suffix_stats)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, the model's ``block_score`` and the ``verdict``.

    ``rules`` maps ``host/path`` to allow or block. Unmatched URLs are blocked if they score 0.5 or
    higher. Null URLs are treated as empty, and URLs without ``://`` have an empty host and path.
    URLs are never truncated, and identical URLs get identical verdicts. Empty input returns an
    empty result. Input columns are preserved unless an added column has the same name.
    """
    url = col("url")
    df = pages.select(struct("*").alias("page"), column(url_col).alias("url")).fillna(
        ""
    )
    if model.trees is None:
        df = df.withColumn("block_score", lit(model.block_rate))
    else:
        df = model.trees.transform(_with_features(df, model))
        df = df.withColumn("block_score", vector_to_array(col("probability"))[1])
    is_blocked = coalesce(
        _is_blocking_rule(col("rule"), rules), col("block_score") >= 0.5
    )
    derived_cols = {
        "host": extract_host(url),
        "path": extract_path(url),
        "rule": match_rule(url, rules),
    }
    classified_df = df.withColumns(derived_cols).withColumn(
        "verdict", when(is_blocked, BLOCK).otherwise(ALLOW)
    )
    added_cols = [*derived_cols, "verdict", "block_score"]
    input_cols = [
        col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_cols
    ]
    return classified_df.select(*input_cols, *added_cols)


def entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a string's characters, in bits."""

    def n_log_n(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def accumulate(acc: Column, char: Column) -> Column:
        run_length = when(char == acc["last"], acc["run"] + 1).otherwise(1)
        total = acc["total"] + n_log_n(run_length) - n_log_n(run_length - 1)
        return struct(char.alias("last"), run_length.alias("run"), total.alias("total"))

    initial_state = expr("named_struct('last', '', 'run', 0, 'total', 0D)")
    total = aggregate(sort_array(split(text, "")), initial_state, accumulate)["total"]
    length = greatest(F.length(text), lit(1))
    return log2(length) - total / length


def _is_blocking_rule(rule: Column, rules: Mapping[str, str]) -> Column:
    if set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"A rule must say {ALLOW} or {BLOCK}")
    block_rules = [name for name, verdict in rules.items() if verdict == BLOCK]
    return when(rule.isNotNull(), rule.isin(block_rules))


def _with_url_parts(df: DataFrame) -> DataFrame:
    url = col("url")
    return df.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    ).withColumns(
        {
            "query": regexp_extract(url, r"^[^?#]*\?([^#]*)", 1),
            "top_domain": substring_index("host", ".", -1),
            "extension": lower(regexp_extract("path", r"\.([^./]*)$", 1)),
        }
    )


def _with_features(df: DataFrame, model: UrlModel) -> DataFrame:
    def count_matches(col_name: str, pattern: str) -> Column:
        return regexp_count(col_name, lit(pattern))

    def match_ratio(col_name: str, pattern: str) -> Column:
        return count_matches(col_name, pattern) / greatest(F.length(col_name), lit(1))

    lexical_features = array(
        *map(F.length, ("url", "host", "path", "query")),
        count_matches("path", "/[^/]"),
        count_matches("host", r"\."),
        count_matches("host", "-"),
        count_matches("query", "[^&;]+"),
        count_matches("query", r"(?i)(^|[&;])utm_"),
        match_ratio("url", "[0-9]"),
        match_ratio("host", "[0-9]"),
        match_ratio("url", "[^A-Za-z0-9]"),
        entropy(col("url")),
        entropy(col("host")),
    )
    default_stats = lit([model.block_rate, 0.0])
    suffix_features = (coalesce(f"of_{suffix}", default_stats) for suffix in SUFFIXES)
    lookups = [
        (stats_df, [suffix]) for suffix, stats_df in model.suffix_statistics.items()
    ]
    features = array_to_vector(concat(lexical_features, *suffix_features))
    return lookup_all(_with_url_parts(df), lookups).withColumn("features", features)

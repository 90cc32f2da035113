"""Skew-aware many-to-one lookup joins.

Customer and product tables grow with the business, so they may not fit in a broadcast. A plain
shuffle join would send every row of a hot key, such as a counter-sale account or a best seller,
to a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillhouse.operators.sizes import (
    broadcastable_fraction,
    fits_broadcast,
    has_small_input,
    is_plain_scan,
    exceeds_broadcast_threshold,
    get_shuffle_partitions,
    estimate_sort_partitions,
)
from tillhouse.runtime import materialize

# Keep splits smaller than an average partition, because several can hash to the same one.
SPLITS_PER_TASK = 4
# Hash buckets per task for skew detection. More buckets replicate fewer lookup rows; fewer
# buckets make counting cheaper.
BUCKETS_PER_TASK = 32
MAX_LITERAL_KEYS = 500
# A sparse subset compresses worse than the full table, so leave headroom under the broadcast limit.
HOT_KEY_BROADCAST_FRACTION = 0.6
SAMPLED_ROWS_PER_HOT_KEY = 4


def column(name: str) -> Column:
    """Return a quoted column reference, so ``name`` may contain spaces, dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def make_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix ``name`` with underscores until it collides with no column in ``dfs``."""
    existing_names = {col_name.lower() for df in dfs for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key. Null keys never match.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    return lookup_all(df, [(lookup_df, on)], how)


def lookup_all(
    df: DataFrame,
    lookups: Iterable[tuple[DataFrame, Sequence[str]]],
    how: str = "left",
    num_partitions: int | None = None,
) -> DataFrame:
    """Join ``df`` to several lookup tables, each on its own join keys.

    A plain join is used when skew is harmless: either the lookup table or the input of ``df`` is
    within the broadcast threshold. The planner estimates an aggregate at roughly its input size,
    so a derived table that appears too large is materialized and measured first. Only a table that
    is still too large requires a shuffle join, with hot keys salted. Skew is detected for all such
    tables in one pass over ``df``. Each shuffle uses ``num_partitions``, which defaults to the
    session's shuffle partition count.
    """
    num_partitions = num_partitions or get_shuffle_partitions(df)
    is_small_input = has_small_input(df)
    lookups = [
        (
            lookup_df if is_small_input else _materialize_for_size_estimate(lookup_df),
            list(on),
        )
        for lookup_df, on in lookups
    ]
    bucket_exprs = {
        index: _bucket(df, lookup_df, on, num_partitions)
        for index, (lookup_df, on) in enumerate(lookups)
        if not (is_small_input or fits_broadcast(lookup_df))
    }
    skewed_buckets_df = (
        _find_skewed_buckets(df, bucket_exprs, num_partitions) if bucket_exprs else None
    )
    if len(bucket_exprs) > 1:
        skewed_buckets_df = materialize(skewed_buckets_df)
    # Add all salts before joining, so their source columns can be pruned before any shuffle.
    joined_df, salt_cols = df, []
    for index, bucket_expr in bucket_exprs.items():
        lookup_df, on = lookups[index]
        salt_cols.append(
            make_unique_column_name(
                "_salt", joined_df, *(table_df for table_df, _ in lookups)
            )
        )
        table_buckets_df = skewed_buckets_df.filter(col("table_no") == index)
        joined_df, replicated_df = _salt_join_sides(
            joined_df, lookup_df, on, bucket_expr, table_buckets_df, salt_cols[-1]
        )
        lookups[index] = replicated_df, [*on, salt_cols[-1]]
    for index, (lookup_df, on) in enumerate(lookups):
        if index in bucket_exprs and num_partitions != get_shuffle_partitions(df):
            joined_df, lookup_df = (
                side_df.repartition(num_partitions, *map(column, on))
                for side_df in (joined_df, lookup_df)
            )
        joined_df = joined_df.join(lookup_df, on, how)
    return joined_df.drop(*salt_cols) if salt_cols else joined_df


def lookup_with_partial_broadcast(
    df: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[str]]], how: str = "left"
) -> DataFrame:
    """Join like :func:`lookup_all`, for a ``df`` that is deterministic and cheap to read twice.

    If several lookup tables would each require a shuffle, the hot-key rows of the last one are
    broadcast, and only rows with other keys are shuffled for that join.
    """
    if has_small_input(df):
        return lookup_all(df, lookups, how)
    num_partitions, lookups = estimate_sort_partitions(df), [
        (_materialize_for_size_estimate(lookup_df), list(on))
        for lookup_df, on in lookups
    ]
    large_indices = [
        index
        for index, (lookup_df, _) in enumerate(lookups)
        if exceeds_broadcast_threshold(lookup_df)
    ]
    if len(large_indices) < 2 or not fits_broadcast(
        hot_lookup_df := _select_hot_key_rows(df, *lookups[large_indices[-1]])
    ):
        return lookup_all(df, lookups, how, num_partitions)
    on = lookups[large_indices[-1]][1]
    hot_lookups = lookups.copy()
    hot_lookups[large_indices[-1]] = hot_lookup_df, on
    hot_joined_df = lookup_all(
        df.join(hot_lookup_df, on, "left_semi"), hot_lookups, how, num_partitions
    )
    return hot_joined_df.unionByName(
        lookup_all(
            df.join(hot_lookup_df, on, "left_anti"), lookups, how, num_partitions
        )
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a salted shuffle join, so no key of ``df`` makes a partition much larger than average.

    Rows are counted per hash bucket of the join key. Each skewed bucket is divided into splits and
    its lookup rows are replicated to all of them, so the result does not depend on a row's salt.
    Only the list of skewed buckets is broadcast. Its size is bounded by the partition count,
    regardless of the data.
    """
    num_partitions = get_shuffle_partitions(df)
    salt_col = make_unique_column_name("_salt", df, lookup_df)
    bucket_expr = _bucket(df, lookup_df, on, num_partitions)
    skewed_buckets_df = _find_skewed_buckets(df, {0: bucket_expr}, num_partitions)
    salted_df, replicated_df = _salt_join_sides(
        df, lookup_df, on, bucket_expr, skewed_buckets_df, salt_col
    )
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)


def filter_by_keys(df: DataFrame, filter_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``filter_df``. Both sides may have duplicate keys."""
    keys_df = filter_df.select(*map(column, on))
    return lookup(
        push_down_key_filter(df, keys_df, on[0]), keys_df.distinct(), on, "left_semi"
    )


def prefilter(
    stored_df: DataFrame, batch_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter out stored rows that cannot match a small batch, ahead of a shuffle by key.

    This avoids shuffling a large table to compare it with a small load. If the batch keys are too
    large to broadcast, ``stored_df`` is returned unchanged, as filtering would add another shuffle.
    """
    keys_df = batch_df.select(*map(column, on))
    if not fits_broadcast(keys_df):
        return stored_df
    return push_down_key_filter(stored_df, keys_df, on[0]).join(
        keys_df, list(on), "left_semi"
    )


def push_down_key_filter(
    stored_df: DataFrame, batch_df: DataFrame, key_col: str
) -> DataFrame:
    """Use predicate pushdown to return a superset of the stored rows matching the batch's keys.

    A small set of keys is inlined as literals, so Parquet statistics and Bloom filters can skip
    row groups with no match. With too many keys, ``stored_df`` is returned unchanged.
    """
    keys_df = batch_df.select(column(key_col)).dropna()
    if (
        not fits_broadcast(keys_df)
        or stored_df.schema[key_col].dataType != keys_df.schema[0].dataType
    ):
        return stored_df
    key_values = [value for (value,) in keys_df.take(MAX_LITERAL_KEYS + 1)]
    if len(key_values) > MAX_LITERAL_KEYS or not all(
        isinstance(v, (int, str)) for v in key_values
    ):
        return stored_df
    return stored_df.filter(
        column(key_col).isin(set(key_values)) if key_values else lit(False)
    )


def _materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    return df if fits_broadcast(df) or is_plain_scan(df) else materialize(df)


def _select_hot_key_rows(
    df: DataFrame, lookup_df: DataFrame, on: list[str]
) -> DataFrame:
    """Return the lookup rows for the most frequent sampled keys, roughly sized to fit a broadcast.

    The subset is materialized, so sampling affects a row's join strategy but never its result.
    """
    max_hot_keys = int(
        lookup_df.count()
        * broadcastable_fraction(lookup_df)
        * HOT_KEY_BROADCAST_FRACTION
    )
    keys_df = df.select(*map(column, on))
    sample_fraction = min(
        SAMPLED_ROWS_PER_HOT_KEY * max_hot_keys / max(keys_df.count(), 1), 1.0
    )
    count_col = make_unique_column_name("_uses", keys_df)
    key_counts_df = (
        keys_df.sample(sample_fraction, 0)
        .groupBy(*map(column, on))
        .agg(count("*").alias(count_col))
    )
    return materialize(
        lookup_df.join(
            key_counts_df.orderBy(desc(count_col)).limit(max_hot_keys), on, "left_semi"
        )
    )


def _bucket(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], num_partitions: int
) -> Column:
    """Build a hash bucket expression for the join key that is consistent across both sides.

    Equal values of different types hash differently, so keys are cast to their common type first.
    """
    join_keys = [column(name) for name in on]
    common_schema = df.select(*join_keys).union(lookup_df.select(*join_keys)).schema
    cast_keys = [
        key.cast(field.dataType) for key, field in zip(join_keys, common_schema)
    ]
    return pmod(xxhash64(*cast_keys), num_partitions * BUCKETS_PER_TASK)


def _find_skewed_buckets(
    df: DataFrame, bucket_exprs: dict[int, Column], num_partitions: int
) -> DataFrame:
    """Return ``table_no``, ``bucket`` and ``splits`` for each bucket that needs multiple splits."""
    bucket_structs = [
        struct(lit(index).alias("table_no"), bucket_expr.alias("bucket"))
        for index, bucket_expr in bucket_exprs.items()
    ]
    row_fraction = (
        count("*") * len(bucket_exprs) / F.sum(count("*")).over(Window.partitionBy())
    )
    split_count = ceil(row_fraction * num_partitions * SPLITS_PER_TASK).alias("splits")
    bucket_splits_df = (
        df.select(inline(array(*bucket_structs)))
        .groupBy("table_no", "bucket")
        .agg(split_count)
    )
    return bucket_splits_df.filter("splits > 1")


def _salt_join_sides(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    bucket_expr: Column,
    skewed_buckets_df: DataFrame,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each ``df`` row and replicate lookup rows per salt in their bucket."""
    bucket_col, splits_col = (
        make_unique_column_name(name, df, lookup_df) for name in ("_bucket", "_splits")
    )
    skewed_buckets_df = broadcast(
        skewed_buckets_df.select("bucket", "splits").toDF(bucket_col, splits_col)
    )
    split_count = coalesce(splits_col, lit(1))

    def add_salt(side_df: DataFrame, salt_expr: Column) -> DataFrame:
        with_splits_df = side_df.select("*", bucket_expr.alias(bucket_col)).join(
            skewed_buckets_df, bucket_col, "left"
        )
        return with_splits_df.select("*", salt_expr.alias(salt_col)).drop(
            bucket_col, splits_col
        )

    # Derive the salt from the partition ID and leading non-key columns, which usually include the
    # row ID. Unlike a random salt, both are stable when a task is retried after executor loss.
    non_key_cols = [
        name
        for name, dtype in df.dtypes
        if name not in on and _is_primitive_type(dtype)
    ]
    row_hash = spark_partition_id() + F.hash(
        lit(0), *map(column, non_key_cols[:8])
    ).cast("bigint")
    salted_df = add_salt(df, pmod(row_hash, split_count))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), split_count - 1)))
    return salted_df, replicated_df


def _is_primitive_type(type_name: str) -> bool:
    return "<" not in type_name and type_name != "variant"

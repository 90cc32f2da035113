"""Sharding by vector bin packing, which balances bytes, tokens and rows at once.

Identical texts form a group that is assigned to a single shard. Each group goes to the shard that
maximises the dot product of the group's demand and the shard's residual capacity. Large and skewed
groups are placed first, leaving the small, balanced ones to even out the shards.

This greedy heuristic is sequential, so it runs in two phases. The few heavy groups are placed
first. The rest are hash-partitioned into lanes of bounded size, which are packed in parallel, each
into its proportional share of the remaining capacity.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    crc32,
    expr,
    greatest,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    unhex,
    xxhash64,
)

from tillhouse.llm.documents import word_count
from tillhouse.operators.joins import column, lookup, make_unique_column_name
from tillhouse.operators.ranking import number_rows
from tillhouse.runtime import materialize

DEMAND_COLUMNS = ("size", "tokens", "rows")
# A group is heavy if it needs at least this fraction of a shard in any dimension. This allows at
# most 3 * 32 heavy groups per shard, regardless of the data.
HEAVY_SHARE = 1 / 32
GROUPS_PER_LANE = 50_000


def pack_into_shards(
    demands: np.ndarray, capacity: np.ndarray, first_shard: int = 0
) -> np.ndarray:
    """Assign each row of ``demands`` to a shard, given each shard's ``capacity`` in the same units.

    The first dimension takes priority: only shards with enough capacity left in it are candidates.
    If there are none, the shard with the most left is used. Ties are broken in shard order,
    starting from ``first_shard``.
    """
    residual = np.roll(capacity, -first_shard, axis=0).astype(float)
    assignments = np.empty(len(demands), np.int32)
    priority = demands.max(axis=1) + np.ptp(demands, axis=1)
    for group in np.argsort(-priority, kind="stable"):
        demand = demands[group]
        fits = residual[:, 0] >= demand[0]
        scores = (
            np.where(fits, residual @ demand, -np.inf) if fits.any() else residual[:, 0]
        )
        assignments[group] = shard = scores.argmax()
        residual[shard] -= demand
    return (assignments + first_shard) % len(capacity)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    groups_per_lane: int = GROUPS_PER_LANE,
) -> DataFrame:
    """Assign documents to balanced shards and return the manifest.

    The manifest has each row's ID, ``size``, ``tokens``, ``text_crc32``, ``shard`` and ``slot``.
    ``size`` is the UTF-8 length plus one for a separator. ``tokens`` defaults to the word count.
    ``slot`` is the zero-based row number within the shard, ordered by ID. Shards are balanced by
    size first, then by tokens and rows as far as possible. A group is only split, into even parts,
    if it is larger than a shard and a single copy of its text fits in one.

    Null texts have size 1 and a null checksum, and form one group. Rows with a null or duplicate ID
    each get a slot. Empty input produces an empty manifest. Other columns are ignored.
    """
    measures = _build_measure_columns(column(text_col), tokens)
    checksum = crc32(column(text_col).cast("binary")).alias("text_crc32")
    rows = materialize(docs.select(column(id_col).alias("id"), *measures, checksum))
    sharded_rows = materialize(_add_shard_column(rows, num_shards, groups_per_lane))
    row_counts = dict(sharded_rows.groupBy("shard").count().collect())
    shard_starts = np.cumsum(
        [1, *(row_counts.get(shard, 0) for shard in range(num_shards))]
    ).tolist()
    return number_rows(sharded_rows, ["shard", "id", "group"], "position").select(
        col("id").alias(id_col),
        "size",
        "tokens",
        "text_crc32",
        "shard",
        (col("position") - lit(shard_starts)[col("shard")]).alias("slot"),
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the documents to a new ``path`` as Parquet, partitioned into ``shard=N`` directories.

    Shard assignment matches :func:`assign_shards`. Multiple tasks can write to each shard, so shard
    size is not limited. An existing ``shard`` column is replaced.
    """
    row_struct = struct(*map(column, docs.drop("shard").columns)).alias("row")
    rows = docs.select(
        column(id_col).alias("id"),
        *_build_measure_columns(column(text_col), tokens),
        row_struct,
    )
    sharded_rows = _add_shard_column(materialize(rows), num_shards, GROUPS_PER_LANE)
    sort_col = make_unique_column_name("_id", docs)
    sorted_rows = sharded_rows.select(
        "row.*", "shard", col("id").alias(sort_col)
    ).orderBy("shard", sort_col)
    sorted_rows.drop(sort_col).write.partitionBy("shard").parquet(path)


def _build_measure_columns(text: Column, tokens: Column | None) -> list[Column]:
    tokens = word_count(text) if tokens is None else coalesce(tokens, lit(0))
    return [
        unhex(coalesce(md5(text), lit(""))).alias("group"),
        (coalesce(octet_length(text), lit(0)).cast("bigint") + 1).alias("size"),
        tokens.cast("bigint").alias("tokens"),
    ]


def _add_shard_column(
    rows: DataFrame, num_shards: int, groups_per_lane: int
) -> DataFrame:
    """Add a ``shard`` column to rows with ``id``, ``group``, ``size`` and ``tokens`` columns."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    groups = _aggregate_demands(rows)
    *totals, max_group_size = groups.agg(
        *map(F.sum, DEMAND_COLUMNS), F.max("size")
    ).first()
    shard_targets = np.array([total or 1 for total in totals]) / num_shards
    if (max_group_size or 0) > shard_targets[0]:
        rows = _split_oversized_groups(rows, groups, float(shard_targets[0]))
        groups = _aggregate_demands(rows)

    normalised_demands = {
        name: col(name) / float(target)
        for name, target in zip(DEMAND_COLUMNS, shard_targets)
    }
    groups = groups.withColumns(normalised_demands)
    is_heavy = greatest(*DEMAND_COLUMNS) >= HEAVY_SHARE
    heavy_groups = sorted(
        groups.filter(is_heavy).select("group", *DEMAND_COLUMNS).collect()
    )
    demands = np.array([group[1:] for group in heavy_groups]).reshape(
        -1, len(DEMAND_COLUMNS)
    )
    capacity = np.ones((num_shards, len(DEMAND_COLUMNS)))
    heavy_shards = pack_into_shards(demands, capacity)
    np.subtract.at(capacity, heavy_shards, demands)
    heavy_assignments = pa.table(
        {
            "group": pa.array([group[0] for group in heavy_groups], pa.binary()),
            "shard": heavy_shards,
        }
    )
    light_assignments = _pack_lanes(groups.filter(~is_heavy), capacity, groups_per_lane)
    assignments = light_assignments.unionByName(
        rows.sparkSession.createDataFrame(heavy_assignments)
    )
    return lookup(rows, materialize(assignments), ["group"], "inner")


def _aggregate_demands(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy("group").agg(F.sum("size"), F.sum("tokens"), count("*"))
    return materialize(totals.toDF("group", *DEMAND_COLUMNS))


def _split_oversized_groups(
    rows: DataFrame, groups: DataFrame, shard_size: float
) -> DataFrame:
    """Salt the keys of groups larger than a shard, giving subgroups of about a quarter shard."""
    # There are fewer oversized groups than shards, which bounds the size of the broadcast.
    oversized = groups.filter(
        (col("size") > shard_size) & (expr("size / rows") <= shard_size)
    )
    split_counts = oversized.select(
        "group", ceil(col("size") * 4 / shard_size).alias("parts")
    )
    joined = rows.join(broadcast(split_counts), "group", "left")
    numbered = number_rows(
        joined.filter("parts IS NOT NULL"), ["group", "id"], "position"
    )
    salted = numbered.withColumn(
        "group", expr("group || binary(string(position % parts))")
    )
    return (
        joined.filter("parts IS NULL")
        .select(rows.columns)
        .union(salted.select(rows.columns))
    )


def _pack_lanes(
    groups: DataFrame, capacity: np.ndarray, groups_per_lane: int
) -> DataFrame:
    capacity = np.maximum(capacity, 1e-12)
    capacity_shares = capacity / capacity.sum(axis=0)

    def pack_lane(key: tuple, lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group")
        demands = np.column_stack([lane[name].to_numpy() for name in DEMAND_COLUMNS])
        assignments = pack_into_shards(
            demands,
            capacity_shares * demands.sum(axis=0),
            key[0].as_py() % len(capacity_shares),
        )
        return pa.table({"group": lane["group"], "shard": assignments})

    num_lanes = max(math.ceil(groups.count() / groups_per_lane), 1)
    groups_by_lane = groups.withColumn(
        "lane", pmod(xxhash64("group"), num_lanes)
    ).groupBy("lane")
    return groups_by_lane.applyInArrow(pack_lane, "group binary, shard int")

"""Size checks based on file sizes and query plan statistics. None of them scan data."""

from __future__ import annotations

from pyspark.sql import DataFrame

SMALL_FILE_BYTES = 8 << 20
# Rows grow to roughly 20 times their on-disk size once they are enriched and being sorted.
TASK_INPUT_BYTES = 16 << 20


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is empty or within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimate_size_bytes(rows) <= max(
        _get_sql_conf(rows).autoBroadcastJoinThreshold(), 0
    )


def broadcastable_fraction(rows: DataFrame) -> float:
    """Return the fraction of ``rows``, from 0 to 1, that fits within the broadcast threshold."""
    threshold_bytes = max(_get_sql_conf(rows).autoBroadcastJoinThreshold(), 0)
    return 1.0 if fits_broadcast(rows) else threshold_bytes / _estimate_size_bytes(rows)


def exceeds_broadcast_threshold(rows: DataFrame) -> bool:
    """Return whether auto-broadcast is enabled and ``rows`` exceeds its threshold."""
    return _get_sql_conf(rows).autoBroadcastJoinThreshold() > 0 and not fits_broadcast(
        rows
    )


def has_small_input(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` is within the broadcast threshold."""
    return (
        _estimate_input_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()
    )


def repartition_small_output(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` if writing it would produce a small file per shuffle partition.

    This affects small inputs when AQE partition coalescing is disabled. Non-deterministic plans,
    such as those with generated IDs, are left unchanged because a task retry could assign
    different values.
    """
    conf = _get_sql_conf(rows)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if conf.adaptiveExecutionEnabled() and conf.coalesceShufflePartitionsEnabled():
        return rows
    num_files = max(parallelism, _estimate_input_bytes(rows) // SMALL_FILE_BYTES)
    is_deterministic = rows._jdf.queryExecution().analyzed().deterministic()
    return (
        rows.repartition(num_files)
        if is_deterministic and 4 * num_files < get_shuffle_partitions(rows)
        else rows
    )


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` only projects a file scan, making its size estimate reliable."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, before any AQE coalescing."""
    return _get_sql_conf(rows).numShufflePartitions()


def estimate_sort_partitions(rows: DataFrame) -> int:
    """Estimate the partitions needed to sort in memory, at least :func:`get_shuffle_partitions`."""
    file_scans = (
        leaf for leaf in _get_plan_leaves(rows) if leaf.nodeName() == "LogicalRelation"
    )
    scan_sizes = (leaf.stats().sizeInBytes() for leaf in file_scans)
    known_bytes = sum(
        size for size in scan_sizes if size < _get_sql_conf(rows).defaultSizeInBytes()
    )
    return max(get_shuffle_partitions(rows), known_bytes // TASK_INPUT_BYTES)


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _estimate_input_bytes(rows: DataFrame) -> int:
    return sum(leaf.stats().sizeInBytes() for leaf in _get_plan_leaves(rows))


def _get_plan_leaves(rows: DataFrame) -> list:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()

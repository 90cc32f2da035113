"""Spark session setup, shared scratch storage, and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.sizes import repartition_small_output
from tillhouse.sources.files import Folder

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Beyond 2,000 partitions Spark averages shuffle block sizes, which would hide skew from
    # adaptive execution. This records accurate sizes for skewed blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A build or a micro-batch uses more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_batch_scratch_dirs: ContextVar[list[Folder] | None] = ContextVar(
    "batch_steps", default=None
)


def create_session(app_name: str = "tillhouse", **settings: str) -> SparkSession:
    """Get or create a session with the library's defaults; sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **settings}).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode. On a cluster, one node's local temporary
    directory would be inaccessible to the other nodes.
    """
    root = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tillhouse-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory at a :func:`new_scratch_path`, deleted on application exit."""
    folder = Folder(spark, new_scratch_path(spark, prefix))
    folder.create()
    folder.remove_on_exit()
    return folder.uri


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and return a DataFrame that reads it back.

    The result survives executor loss, gives the planner accurate size statistics, and supports
    column pruning. The directory is deleted when the application, or an enclosing
    :func:`short_lived_steps` block, exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    repartition_small_output(df).write.mode("errorifexists").parquet(path)
    if (scratch_dirs := _batch_scratch_dirs.get()) is None:
        Folder(spark, path).remove_on_exit()
    else:
        scratch_dirs.append(Folder(spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_steps() -> Iterator[None]:
    """Delete the block's :func:`materialize` output on exit, so streams do not accumulate it."""
    scratch_dirs: list[Folder] = []
    token = _batch_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _batch_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in order.

    One job's straggler tasks then overlap with other jobs instead of leaving the cluster idle. If
    any job fails, its error is raised after all jobs have finished.
    """
    # Each job needs its own copy of the caller's Spark local properties, because it mutates them.
    targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]

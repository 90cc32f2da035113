"""A streaming sink that applies each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.runtime import short_lived_steps
from tillhouse.sources.warehouse import Warehouse

BatchJob = Callable[[Warehouse, DataFrame], object]


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    job: BatchJob,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``job`` on each micro-batch, at an ``interval`` like ``'1 minute'`` or until caught up.

    The batch id is committed atomically with the batch's writes. When Spark retries an interrupted
    batch, the id shows whether it was already applied. The checkpoint is stored in the warehouse,
    under ``name``, so that it stays in sync with the data.
    """
    last_batch_key = f"stream.{name}.last_batch"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_steps(), warehouse.update():
            if batch_id > warehouse.note(last_batch_key, -1):
                job(warehouse, batch)
                warehouse.set_note(last_batch_key, batch_id)
            else:
                # A stateful stream only advances its state when the batch is computed.
                batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )

"""Run streaming queries with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barmill.storage import Location
from barmill.tables import Mark


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger settings for a streaming query.

    If ``every`` is set (e.g. "1 minute"), the query keeps running at that interval. Otherwise it
    processes the available data and stops; the next run resumes from the same ``checkpoint``.
    """

    checkpoint: Location
    every: str | None = None


def read_inbox(
    spark: SparkSession,
    input_dir: Location,
    schema: StructType,
    max_batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` in size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        # By default, Spark skips files more than a week older than the latest file it has seen.
        .option("maxFileAge", "36500d")
        .parquet(str(input_dir))
    )


def start(
    stream_df: DataFrame,
    config: Progress,
    batch_handler: Callable[[DataFrame, Mark], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its idempotency key.

    After a restart, Spark replays the unfinished batch with the same ``Mark``, so tables that
    already committed it skip the write.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so it has the same lifetime as the batch IDs.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(
            batch_df, Mark(f"stream-{query_id or config.checkpoint}", batch_id)
        )

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", str(config.checkpoint))
        .trigger(**trigger)
        .start()
    )

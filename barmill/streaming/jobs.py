"""Registry of streaming jobs with their input schemas and output tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barmill.functions.clock import epoch_micros
from barmill.plans.extract import REJECTED_ARCHIVES
from barmill.plans.load import RECORD_RAW
from barmill.schemas import ARCHIVES, LANDING_FILES, RAW_WITH_LINEAGE, TableDefinition
from barmill.storage import Location, parquet_writer
from barmill.streaming import bars, ingest
from barmill.streaming.runner import Progress, read_inbox
from barmill.tables import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """Definition of a streaming job.

    ``function`` receives a stream matching ``schema``, a ``Progress`` and ``tables`` in order.
    """

    function: Callable[..., StreamingQuery]
    schema: StructType
    arrived_at: str
    tables: Mapping[str, TableDefinition]

    def start(
        self,
        input_dir: Location,
        warehouse: Warehouse,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Stream Parquet files from ``input_dir``, resuming from the job's checkpoint."""
        config = Progress(
            warehouse.folder / "_progress" / self.function.__name__, trigger_interval
        )
        tables = [warehouse.table(*table) for table in self.tables.items()]
        return self.function(
            read_inbox(warehouse.spark, input_dir, self.schema), config, *tables
        )

    def backfill(
        self,
        history_df: DataFrame,
        input_dir: Location,
        warehouse: Warehouse,
        num_batches: int = 3,
    ) -> None:
        """Replay historical rows through the job in their original arrival order.

        Rows are written to ``input_dir`` in similarly sized batches. For each batch, the job resumes
        from its checkpoint, processes the available data and stops.
        """
        arrival_time = coalesce(epoch_micros(self.arrived_at), lit(0))
        quantiles = [(i + 1) / num_batches for i in range(num_batches)]
        cutoffs = (
            history_df.agg(percentile_approx(arrival_time, quantiles)).first()[0] or []
        )
        remaining_df = history_df
        for cutoff in [
            *sorted({cutoff for cutoff in cutoffs if cutoff < cutoffs[-1]}),
            None,
        ]:
            batch_df = (
                remaining_df
                if cutoff is None
                else remaining_df.filter(arrival_time <= cutoff)
            )
            parquet_writer(batch_df).parquet(str(input_dir), mode="append")
            self.start(input_dir, warehouse).awaitTermination()
            remaining_df = history_df.filter(arrival_time > cutoff)


STREAM_JOBS = {
    "archives": StreamJob(
        ingest.archives_to_curated,
        ARCHIVES,
        "fetched_at",
        {
            "raw": RAW_WITH_LINEAGE,
            "curated": ingest.ARCHIVE_CURATED,
            "rejected_archives": REJECTED_ARCHIVES,
        },
    ),
    "files": StreamJob(
        ingest.files_to_raw,
        LANDING_FILES,
        "modified_at",
        {"raw": RECORD_RAW, "rejected_files": ingest.REJECTED_FILES},
    ),
    "distinct_bars": StreamJob(
        bars.keep_distinct_bars,
        RAW_WITH_LINEAGE.schema,
        "loaded_at",
        {"distinct_bars": bars.DISTINCT_BARS},
    ),
    "latest_prices": StreamJob(
        bars.keep_latest_prices,
        RAW_WITH_LINEAGE.schema,
        "loaded_at",
        {"latest_prices": bars.LATEST_PRICES},
    ),
    "daily_bars": StreamJob(
        bars.keep_daily_bars,
        RAW_WITH_LINEAGE.schema,
        "loaded_at",
        {"hourly_versions": bars.HOURLY_VERSIONS, "daily_bars": bars.DAILY_BARS},
    ),
}

"""Read input tables as file streams and process each micro-batch exactly once."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.sources.deliveries import Delivery, sync_deliveries
from swingwatch.sources.files import Folder
from swingwatch.sources.schemas import SCHEMAS, create_empty_df
from swingwatch.sources.shared import scratch_scope
from swingwatch.sources.stored import ProgressMarker, StoredTable
from swingwatch.sources.tables import Source, as_source

REPLAY_BATCHES = 3

# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

ApplyBatch = Callable[[DataFrame, ProgressMarker], None]


class SourceChangedError(RuntimeError):
    """Raised when files streamed in place have changed, so new rows cannot be identified."""


@dataclass(frozen=True)
class Feed:
    """The input source and trigger settings for a streaming job.

    Rows arrive as Parquet files in the ``inbox`` folder. Without an inbox, the source table is
    replayed in a few micro-batches and later runs ingest only new rows. The job processes the
    available data and stops, unless an ``interval`` such as ``"5 minutes"`` is set to poll the inbox.
    """

    inbox: str | None = None
    files_per_batch: int = 1000
    interval: str | None = None

    def read(
        self, spark: SparkSession, source: Source, table: str, output: str
    ) -> DataFrame:
        """Read a table as a stream with its declared schema, keeping job state in ``output``."""
        reader = spark.readStream.schema(SCHEMAS[table]).options(**MAX_FILE_AGE_OPTIONS)

        def read_file_stream(folder: str, file_count: float = math.inf) -> DataFrame:
            files_per_trigger = math.ceil(
                min(self.files_per_batch, file_count / REPLAY_BATCHES)
            )
            return reader.option("maxFilesPerTrigger", files_per_trigger).parquet(
                folder
            )

        if self.inbox:
            return read_file_stream(self.inbox)
        if self.interval:
            raise ValueError("a job can only keep watching an inbox")
        source = as_source(source)
        staging_table = StoredTable(spark, f"{output}/replay")
        deliveries = sync_deliveries(spark, source, table, output)
        source_df = source.read(spark, table)
        # Stream the table in place if its files allow it, otherwise from a staging copy. The first
        # run fixes this choice, and both paths produce the same rows.
        has_checkpoint = Folder(spark, str(output)).has("checkpoints/replay")
        if not staging_table.exists() and (
            has_checkpoint or _is_streamable(source_df, table)
        ):
            if deliveries[0].starts_over:
                raise SourceChangedError(
                    f"files of {table} were changed; use a new output folder"
                )
            return read_file_stream(source.location(table), len(source_df.inputFiles()))
        for delivery in deliveries:
            _append_delivery(staging_table, delivery)
        committed_folders = [
            folder.rpartition("/")[2] for folder in staging_table.current_folders()
        ]
        parent_folder = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        reader.option("recursiveFileLookup", "true")
        return read_file_stream(
            staging_table.path, len(staging_table.read().inputFiles())
        ).where(parent_folder.isin(committed_folders))

    def follow(self, stream: DataFrame, apply_batch: ApplyBatch, output: str) -> None:
        """Run the streaming query, calling ``apply_batch`` on each micro-batch.

        On restart, Spark replays the uncommitted batch with the same rows and progress marker, so
        writes that use the marker are idempotent. If no rows arrive, an empty batch ordered before
        all others is applied to ensure the output tables exist.
        """
        # Track progress separately per mode so a job can switch from replay to an inbox.
        mode = "inbox" if self.inbox else "replay"
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                apply_batch(batch_df, ProgressMarker(mode, batch_id))

        query = (
            stream.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{output}/checkpoints/{mode}")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not any(progress.numInputRows for progress in query.recentProgress):
            process_batch(create_empty_df(stream.sparkSession, stream.schema), -1)


def _is_streamable(df: DataFrame, table: str) -> bool:
    """Return whether a table has its declared schema and enough Parquet files for several batches."""
    files = df.inputFiles()
    is_plain_parquet = all(f"/{table}.parquet/" in path for path in files)
    return (
        len(files) >= REPLAY_BATCHES
        and is_plain_parquet
        and df.schema == SCHEMAS[table]
    )


def _append_delivery(staging_table: StoredTable, delivery: Delivery) -> None:
    """Append a delivery's new rows to the staging table, in enough files for several batches."""
    if staging_table.has_reached(delivery.mark()):
        return
    df = delivery.rows
    rows_per_file = math.ceil(df.count() / REPLAY_BATCHES)
    if delivery.starts_over and staging_table.exists():
        df = df.exceptAll(staging_table.read())
    staging_table.append(df, delivery.mark(), rows_per_file=rows_per_file)

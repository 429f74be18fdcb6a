"""Track incremental additions to a source table between job runs.

Rows can arrive out of order, so no column can serve as a high-water mark. Instead, a version log
in the job's output folder records the run in which each source file was first seen.
"""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.sources.files import Folder, get_file_signatures
from swingwatch.sources.schemas import conform_to_schema
from swingwatch.sources.stored import ProgressMarker, StoredTable
from swingwatch.sources.tables import Source, as_source
from swingwatch.sources.versions import VersionLog

_PROGRESS_KEY = "delivery"

# Spark formats the scheme prefix of file URIs inconsistently.
_SCHEME_PATTERN = "^[^/]*/+"


class Delivery(NamedTuple):
    """The new rows detected by one run. Rereading a delivery always returns the same rows.

    If files were modified or deleted, or a database source has changed, new rows cannot be
    identified. ``starts_over`` is then set: the delivery is a full reload superseding earlier ones.
    """

    number: int
    rows: DataFrame
    starts_over: bool

    def mark(self, offset: int | None = None) -> ProgressMarker:
        """Return the progress marker for applying this delivery in full, or up to ``offset``."""
        return ProgressMarker(
            _PROGRESS_KEY,
            [self.number + 1] if offset is None else [self.number, offset],
        )

    def reached(self, table: StoredTable) -> int | None:
        """Return the offset up to which an interrupted run applied this delivery to the table."""
        number, *offset = table.position(_PROGRESS_KEY) or [None]
        return offset[0] if offset and number == self.number else None


def sync_deliveries(
    spark: SparkSession, source: Source, table: str, output: str
) -> list[Delivery]:
    """Record source changes in the version log and return the table's current deliveries."""
    source_df = as_source(source).read(spark, table)
    version_log = VersionLog(Folder(spark, f"{output}/_seen"))
    full_df = conform_to_schema(source_df, table)
    paths = source_df.inputFiles()
    signatures = (
        get_file_signatures(spark, paths) if paths else {"": _checksum(full_df)}
    )
    latest = version_log.latest()
    known_files = latest.get("files", {})
    if any(
        signatures.get(path) != signature
        for path, (signature, _) in known_files.items()
    ):
        known_files = {}
    next_number = latest["number"] + 1
    files = {
        path: known_files.get(path, [signature, next_number])
        for path, signature in signatures.items()
    }
    if files != known_files:
        version_log.commit({"number": next_number, "files": files})

    def read_delivery(number: int) -> DataFrame:
        delivery_paths = [
            re.sub(_SCHEME_PATTERN, "", path)
            for path, (_, first_seen) in files.items()
            if first_seen == number
        ]
        if len(delivery_paths) == len(files):
            return full_df
        file_path = F.regexp_replace("_metadata.file_path", _SCHEME_PATTERN, "")
        return conform_to_schema(source_df.where(file_path.isin(delivery_paths)), table)

    numbers = sorted({first_seen for _, first_seen in files.values()})
    return [
        Delivery(number, read_delivery(number), 1 < number == numbers[0])
        for number in numbers
    ]


def get_pending_deliveries(
    spark: SparkSession, source: Source, table: str, target: StoredTable
) -> list[Delivery]:
    """Return the table's deliveries that have not been fully applied to the target."""
    deliveries = sync_deliveries(spark, source, table, target.path)
    return [
        delivery for delivery in deliveries if not target.has_reached(delivery.mark())
    ]


def _checksum(df: DataFrame) -> str:
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(28)"))
    ).first()
    return f"{row_count} rows, hashing to {hash_sum}"

"""Storage shared by all executors, used for intermediate results and default output locations."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from swingwatch.sources.files import ScratchFolder

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="swingwatch-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if given, otherwise a unique path for this run under the shared folder."""
    if output is not None:
        return str(output).rstrip("/")
    return f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the rows to Parquet in the shared folder and read them back, to survive executor loss.

    Unlike a checkpoint, Parquet provides accurate size statistics and column pruning, so Spark
    can broadcast small results up front and avoid reading every column of wide ones.
    """
    spark = rows.sparkSession
    folder = _SCOPE.get() or ScratchFolder(spark, get_shared_folder(spark)).path
    return _write_table(rows, folder, partition_by)


def read_partition(materialized_df: DataFrame, column: str, value: int) -> DataFrame:
    """Read one partition by path, since Spark would estimate a filter at the full table's size."""
    folders = {
        unquote(file).rpartition("/")[0] for file in materialized_df.inputFiles()
    }
    partition_paths = [
        folder for folder in folders if folder.endswith(f"/{column}={value}")
    ]
    return materialized_df.sparkSession.read.load(
        partition_paths, "parquet", materialized_df.drop(column).schema
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows. Unlike ``materialize``, this preserves partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


class IterationCheckpointer:
    """Materialize loop state on each iteration and delete the previous iteration's files."""

    def __init__(self):
        self._last: ScratchFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows, invalidating the DataFrame returned by the previous call."""
        spark = rows.sparkSession
        scratch = ScratchFolder(spark, _SCOPE.get() or get_shared_folder(spark))
        materialized_df = _write_table(rows, scratch.path)
        if self._last:
            self._last.discard()
        self._last = scratch
        return materialized_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this block when the block exits, not at application exit."""
    scratch = ScratchFolder(spark, get_shared_folder(spark))
    token = _SCOPE.set(scratch.path)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        scratch.discard()


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily let each task write to up to ``folders`` partition folders concurrently.

    This avoids the sort by partition column that normally precedes the write. The setting is
    session-wide, so no other thread should run a partitioned write on the session meanwhile.
    """
    previous_limit = spark.conf.get(_MAX_WRITERS_CONF)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(_MAX_WRITERS_CONF, folders + 1)
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_CONF, previous_limit)


def _write_table(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

"""Result tables with atomic, versioned writes. See ``swingwatch.sources.versions``."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swingwatch.operators.joins import null_safe_join
from swingwatch.operators.partitioning import can_broadcast
from swingwatch.sources.files import Folder, UniqueFolder
from swingwatch.sources.shared import materialize
from swingwatch.sources.versions import (
    WRITE_COLUMN,
    VersionLog,
    get_current_version_folder,
    create_write_folder,
)

# These options keep CSV readable in spreadsheets while distinguishing nulls from empty strings.
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "nullValue": "#N/A",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

ValidateFn = Callable[[DataFrame], None]
CombineFn = Callable[[DataFrame], DataFrame]


class IncompleteWriteError(RuntimeError):
    """Raised when the number of rows written differs from the number read."""


class ProgressMarker(NamedTuple):
    """The last processed position of an input, committed atomically with the rows it covers."""

    name: str
    position: int | list[int]


@dataclass(frozen=True)
class _TableVersion:
    number: int
    folders: Sequence[str] = ()
    marks: Mapping[str, int] = field(default_factory=dict)
    schema: dict | None = None
    partition_by: str | None = None
    file_format: str | None = None
    last_write: str = ""

    def only(self, partitions: Iterable) -> Self:
        values = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        folders = [
            folder for folder in self.folders if folder.rpartition("=")[2] in values
        ]
        return replace(self, folders=folders)

    def without(self, partitions: Iterable) -> Self:
        excluded = set(self.only(partitions).folders)
        return replace(
            self, folders=[folder for folder in self.folders if folder not in excluded]
        )


class StoredTable:
    """A file-based table, optionally partitioned by a numeric, date or simple string column.

    Readers need only the path, as each version stores its layout and schema. With ``rebalance``,
    rows are shuffled so that small partitions produce few files and large ones are spread across
    many tasks; without it, each task writes its own rows.

    A run that processes multiple batches cleans up the folders it wrote for earlier batches once
    neither the current nor the previous version references them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        rebalance: bool = True,
    ):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._folder = Folder(spark, self.path)
        self._versions = VersionLog(self._folder)
        self._partition_by = partition_by
        self._file_format = file_format
        self._rebalance = rebalance and partition_by is not None
        self._own_batches: dict[UniqueFolder, set[str]] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().number > 0

    def position(self, name: str) -> int | list[int] | None:
        """Return the last committed position of the named progress marker."""
        return self._current().marks.get(name)

    def has_reached(self, mark: ProgressMarker) -> bool:
        """Return whether input up to ``mark`` is committed. Writes with such a marker are no-ops."""
        position = self.position(mark.name)
        return position is not None and position >= mark.position

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partition values."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return self._load(version if partitions is None else version.only(partitions))

    def read_last_write(self) -> DataFrame:
        """Read only the rows from the latest committed write."""
        version = self._current()
        folders = [
            folder
            for folder in version.folders
            if folder.startswith(version.last_write)
        ]
        return self._load(replace(version, folders=folders))

    def read_matching(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read the current rows whose keys appear in ``rows``, using a null-safe semi join."""
        # The range filter lets the scan skip files based on their min/max statistics.
        key_col = F.col(keys[0])
        min_key, max_key = rows.agg(F.min(key_col), F.max(key_col)).first()
        candidates = self.read().where(
            key_col.between(F.lit(min_key), F.lit(max_key)) | key_col.isNull()
        )
        return null_safe_join(candidates, rows, keys, "left_semi")

    def replace(
        self,
        rows: DataFrame,
        order_by: Sequence[str] = (),
        check: ValidateFn | None = None,
        mark: ProgressMarker | None = None,
    ) -> None:
        """Overwrite the table. ``check`` validates the written rows and raises to abort the commit."""
        if order_by:
            rows = rows.orderBy(*filter(None, [self._partition_by, *order_by]))
        else:
            rows = self._rebalanced(rows)
        self._write(rows, replace(self._current(), folders=()), mark, check)

    def replace_by_parts(
        self, partition_dfs: Mapping[str, DataFrame], check: ValidateFn | None = None
    ) -> None:
        """Like ``replace``, but with one DataFrame per partition value, all sharing a schema.

        Each DataFrame is written directly to its partition folder. This avoids the per-task sort
        that a partitioned write of a single DataFrame requires.
        """
        (schema,) = {df.schema.toNullable() for df in partition_dfs.values()}
        write_folder = create_write_folder(self._spark, self.path)
        base = replace(self._current(), folders=())
        options = FORMAT_OPTIONS.get(self._file_format, {})
        for partition_value, df in partition_dfs.items():
            folder = f"{write_folder.path}/{self._partition_by}={partition_value}"
            df.write.save(folder, self._file_format, **options)
        self._commit(
            write_folder, schema.add(self._partition_by, "string"), base, None, check
        )

    def replace_partitions(self, rows: DataFrame, partitions: Iterable) -> None:
        """Overwrite the given partitions with ``rows``. Those with no new rows become empty."""
        self._write(self._rebalanced(rows), self._current().without(partitions))

    def append(
        self,
        rows: DataFrame,
        mark: ProgressMarker | None = None,
        rows_per_file: int = 0,
    ) -> None:
        """Append ``rows``, optionally limiting the number of rows per file."""
        self._write(
            self._rebalanced(rows),
            self._current(),
            mark,
            maxRecordsPerFile=rows_per_file,
        )

    def append_new(
        self, rows: DataFrame, keys: Sequence[str], mark: ProgressMarker
    ) -> None:
        """Append one row per key not yet in the table. Each key must map to a single partition."""
        rows = rows.dropDuplicates(list(keys))
        if self.exists() and not self.has_reached(mark):
            rows = materialize(rows)
            # Semi join first, so the table is scanned without a shuffle if the new rows can be broadcast.
            existing = self.read(self._partitions_in(rows)).join(
                rows, list(keys), "left_semi"
            )
            rows = rows.join(existing, list(keys), "left_anti")
        self.append(rows, mark)

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        combine: CombineFn,
        mark: ProgressMarker,
        touched: Sequence | None = None,
    ) -> None:
        """Upsert ``changes``, which must have the table's columns and one row per key.

        ``combine`` receives the union of the changes and the existing rows with the same keys, and
        reduces it to one row per key; it must leave rows with a unique key unchanged. Only affected
        partitions are rewritten, without a shuffle if the changes can be broadcast and with one
        otherwise.

        Finding the affected partitions requires materializing the changes and looking up their keys
        in the table. Callers that know all of them can skip both steps by passing ``touched``.
        """
        if self.has_reached(mark):
            return
        if not self.exists():
            self.replace(changes, mark=mark)
        elif self._partition_by is None:
            self.replace(_merge_changes(self.read(), changes, keys, combine), mark=mark)
        else:
            self._merge_partitions(changes, keys, combine, mark, touched)

    def compact(self) -> None:
        """Compact many small writes into one, preserving the layout and progress markers."""
        version = self._current()
        table = StoredTable(
            self._spark, self.path, version.partition_by, version.file_format
        )
        table.replace(self.read())

    def current_folders(self) -> list[str]:
        """Return the current version's data folders, for tools that read the files directly."""
        return [f"{self.path}/{folder}" for folder in self._current().folders]

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded and uncommitted writes, which a retention job may delete.

        Only call this while no job is writing.
        """
        used, unused = set(self._current().folders), []
        partly_used = {folder.partition("/")[0] for folder in used} - used
        for write_name in self._folder.subfolders():
            if write_name in partly_used:
                unused += [
                    folder
                    for folder in self._partitions_of(write_name)
                    if folder not in used
                ]
            elif write_name.startswith(f"{WRITE_COLUMN}=") and write_name not in used:
                unused.append(write_name)
        return [f"{self.path}/{folder}" for folder in unused]

    def _current(self) -> _TableVersion:
        return _TableVersion(**self._versions.latest())

    def _merge_partitions(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        combine: CombineFn,
        mark: ProgressMarker,
        touched: Sequence | None,
    ) -> None:
        version = self._current()
        if touched is None:
            changes = materialize(changes)
            affected_rows = (
                changes
                if self._partition_by in keys
                else self.read_matching(changes, keys)
            )
            touched = self._partitions_in(affected_rows)
        merged = _merge_changes(
            self._load(version.only(touched)), changes, keys, combine
        )
        self._write(merged, version.without(touched), mark)

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", self._partition_by) if self._rebalance else rows

    def _write(
        self,
        rows: DataFrame,
        base: _TableVersion,
        mark: ProgressMarker | None = None,
        check: ValidateFn | None = None,
        **options: int,
    ) -> None:
        """Write ``rows`` and commit a version that adds them to the folders of ``base``."""
        if mark and self.has_reached(mark):
            return
        if base.folders:
            if (base.partition_by, base.file_format) != (
                self._partition_by,
                self._file_format,
            ):
                raise ValueError(f"{self.path} holds a table with another layout")
            rows = rows.to(StructType.fromJson(base.schema))
        write_folder = create_write_folder(self._spark, self.path)
        options |= FORMAT_OPTIONS.get(self._file_format, {})
        writer = rows.write.format(self._file_format).options(**options)
        writer.save(write_folder.path, partitionBy=self._partition_by)
        self._commit(write_folder, rows.schema, base, mark, check)

    def _commit(
        self,
        write_folder: UniqueFolder,
        schema: StructType,
        base: _TableVersion,
        mark: ProgressMarker | None,
        check: ValidateFn | None,
    ) -> None:
        previous = self._current()
        new_folders = (
            self._partitions_of(write_folder.name)
            if self._partition_by
            else [write_folder.name]
        )
        version = _TableVersion(
            number=base.number + 1,
            folders=[*base.folders, *new_folders],
            marks={**base.marks, mark.name: mark.position} if mark else base.marks,
            schema=schema.toNullable().jsonValue(),
            partition_by=self._partition_by,
            file_format=self._file_format,
            last_write=write_folder.name,
        )
        if check:
            check(self._load(version))
        self._versions.commit(asdict(version))
        if mark:
            self._own_batches[write_folder] = set(new_folders)
            self._free_own_batches(needed={*previous.folders, *version.folders})

    def _free_own_batches(self, needed: set[str]) -> None:
        for write_folder, folders in list(self._own_batches.items()):
            if folders & needed:
                for folder in folders - needed:
                    write_folder.discard(folder.partition("/")[2])
                folders &= needed
            else:
                write_folder.discard()
                del self._own_batches[write_folder]

    def _partitions_in(self, rows: DataFrame) -> list:
        return [
            value for (value,) in rows.select(self._partition_by).distinct().collect()
        ]

    def _partitions_of(self, write_name: str) -> list[str]:
        return [
            f"{write_name}/{partition}"
            for partition in self._folder.subfolders(write_name)
        ]

    def _load(self, version: _TableVersion) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        return self._spark.read.load(
            [f"{self.path}/{folder}" for folder in version.folders],
            version.file_format,
            StructType(list(schema)).add(WRITE_COLUMN, "string"),
            basePath=self.path,
            **FORMAT_OPTIONS.get(version.file_format, {}),
        ).select(*schema.names)


def _merge_changes(
    existing: DataFrame, changes: DataFrame, keys: Sequence[str], combine: CombineFn
) -> DataFrame:
    if can_broadcast(existing) or not can_broadcast(changes):
        return combine(existing.unionByName(changes))
    matched = null_safe_join(existing, changes, keys, "left_semi")
    unmatched = null_safe_join(existing, changes, keys, "left_anti")
    return unmatched.unionByName(combine(matched.unionByName(changes)))


def publish(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    order_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path, partition_by, file_format)
    table.replace(rows, order_by)
    return table.read()


def read_part(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read one of several tables published together in a ``new_version`` of ``path``."""
    return StoredTable(
        spark, f"{get_current_version_folder(spark, path)}/{table_name}"
    ).read()


def check_row_count(table: str, rows_written: int, rows_read: int) -> None:
    """Raise ``IncompleteWriteError`` if the written and read row counts differ."""
    if rows_written != rows_read:
        raise IncompleteWriteError(
            f"{table}: {rows_read} rows were read, but {rows_written} written"
        )

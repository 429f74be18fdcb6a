"""Export results as sheets at stable paths, for users and tools that do not read the version log.

A sheet is a folder of files named ``part-00000``, ``part-00001`` and so on, in row order.
In CSV format, each file has a header and stays within spreadsheet row limits.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swingwatch.sources.files import Folder, ScratchFolder
from swingwatch.sources.shared import unsorted_writes
from swingwatch.sources.stored import FORMAT_OPTIONS

ROWS_PER_FILE = 1_000_000

# Strings matching the null marker, after any leading apostrophes, are escaped with an extra one.
_NULL_MARKER_PATTERN = rf"'*{re.escape(FORMAT_OPTIONS['csv']['nullValue'])}\z"


def write_sheet(
    rows: DataFrame,
    path: str,
    order_by: Sequence[str],
    file_format: str = "csv",
    split: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Overwrite the sheet at ``path`` with the rows, then read back and return its contents.

    ``split`` maps path-safe sheet names to filter conditions. Rows matching each condition are
    written to a subfolder of ``path`` with that name. All sheets share a single sort, and the
    returned DataFrame has the sheet name in a ``sheet`` column.

    Files are written to a staging folder, then each atomically replaces its existing counterpart.
    Any leftover files from a previous write are overwritten with zero-row files.
    """
    spark = rows.sparkSession
    options = FORMAT_OPTIONS.get(file_format, {})
    string_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and file_format == "csv"
    ]
    escaped = {
        name: F.regexp_replace(name, f"^({_NULL_MARKER_PATTERN})", "'$1")
        for name in string_columns
    }
    unescaped = {
        name: F.regexp_replace(name, f"^'({_NULL_MARKER_PATTERN})", "$1")
        for name in string_columns
    }
    sorted_df = rows.orderBy(*order_by)
    staging = ScratchFolder(spark, path, hidden=True)

    def write_to_staging(
        df: DataFrame, subfolder: str, partition_by: str | None = None
    ) -> None:
        writer = df.withColumns(escaped).write.option(
            "maxRecordsPerFile", ROWS_PER_FILE
        )
        writer.save(
            f"{staging.path}/{subfolder}",
            file_format,
            partitionBy=partition_by,
            **options,
        )

    def list_staged_files(subfolder: str) -> list[tuple[Folder, str]]:
        folder = Folder(spark, f"{staging.path}/{subfolder}")
        return (
            [(folder, part) for part in _list_part_files(folder, ".*")]
            if folder.has(".")
            else []
        )

    def publish_sheet(subfolder: str, target: Folder) -> None:
        target.create()
        staged_files = list_staged_files(subfolder)
        existing_files = _list_part_files(target, rf"\.{file_format}")
        for empty_index in range(len(staged_files), max(len(existing_files), 1)):
            write_to_staging(rows.limit(0), f"{subfolder}/none-{empty_index}")
            staged_files += list_staged_files(f"{subfolder}/none-{empty_index}")
        for index, (folder, part) in enumerate(staged_files):
            folder.hand_over(part, target, f"part-{index:05d}.{file_format}")

    try:
        if split:
            target_paths = {
                f"rows/sheet={sheet_name}": f"{path}/{sheet_name}"
                for sheet_name in split
            }
            matching_sheets = F.array(
                *(
                    F.when(condition, sheet_name)
                    for sheet_name, condition in split.items()
                )
            )
            routed_df = sorted_df.withColumn("sheet", F.explode(matching_sheets)).where(
                F.isnotnull("sheet")
            )
            with unsorted_writes(spark, folders=len(split)):
                write_to_staging(routed_df, "rows", partition_by="sheet")
        else:
            target_paths = {"rows": path}
            write_to_staging(sorted_df, "rows")
        for subfolder, target_path in target_paths.items():
            publish_sheet(subfolder, Folder(spark, target_path))
    finally:
        staging.discard()
    written_df = spark.read.load(
        list(target_paths.values()), file_format, rows.schema, **options
    )
    if split:
        parent_folder = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        written_df = written_df.withColumn("sheet", parent_folder)
    return written_df.withColumns(unescaped)


def _list_part_files(folder: Folder, suffix_pattern: str) -> list[str]:
    parts = [
        name
        for name in folder.files()
        if re.fullmatch(rf"part-\d+{suffix_pattern}", name)
    ]
    return sorted(parts, key=len)

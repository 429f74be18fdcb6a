"""Input table sources: a folder of files or a relational database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from swingwatch.sources.files import Folder
from swingwatch.sources.schemas import SCHEMAS, conform_to_schema
from swingwatch.sources.stored import StoredTable


@dataclass(frozen=True)
class FolderSource:
    """A folder that holds each table as a file or folder named ``<table>.<file_format>``.

    The format must be self-describing, like Parquet or ORC. Reads fall back to a ``StoredTable``
    named ``<table>``, so one job's output folder can be another job's source.
    """

    path: str
    file_format: str = "parquet"

    def location(self, table: str) -> str:
        """Return the path of the given table."""
        return f"{self.path.rstrip('/')}/{table}.{self.file_format}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table with its stored schema."""
        if Folder(spark, self.path).has(f"{table}.{self.file_format}"):
            return spark.read.load(self.location(table), format=self.file_format)
        stored_table = StoredTable(spark, f"{self.path}/{table}")
        if not stored_table.exists():
            raise FileNotFoundError(f"{self.path} has no table {table}")
        return stored_table.read()


@dataclass(frozen=True)
class JdbcSource:
    """A relational warehouse, read in parallel by range partitioning on each table's first column.

    ``options`` are passed to Spark's JDBC reader and include the credentials. ``table_names`` maps
    a table to its name in the warehouse where that differs, or to an aliased subquery where
    columns need renaming or casting.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    max_connections: int = 32
    keys_per_connection: int = 1_000_000

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table with its database schema."""
        dbtable = self.table_names.get(table, table)
        reader = self._reader(spark).option("dbtable", dbtable)
        for column in reader.load().columns:
            if column.lower() == SCHEMAS[table].names[0]:
                reader.options(**self._ranges(spark, dbtable, column))
        return reader.load()

    def _ranges(self, spark: SparkSession, dbtable: str, key: str) -> dict:
        """Build the JDBC partitioning options by querying the key's minimum and maximum."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        quoted_key = dialect.quoteIdentifier(key)
        bounds_query = f"SELECT MIN({quoted_key}) AS lowest, MAX({quoted_key}) AS highest FROM {dbtable}"
        min_key, max_key = (
            self._reader(spark).option("query", bounds_query).load().first()
        )
        if not isinstance(min_key, int):
            return {}
        num_partitions = min(
            self.max_connections, (max_key - min_key) // self.keys_per_connection + 1
        )
        return dict(
            partitionColumn=key,
            lowerBound=min_key,
            upperBound=max_key,
            numPartitions=num_partitions,
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"url": self.url, "fetchsize": "10000", **self.options}
        return spark.read.format("jdbc").options(**options)


# A plain string is the path to a folder of Parquet tables.
Source = str | FolderSource | JdbcSource


def as_source(source: Source) -> FolderSource | JdbcSource:
    """Wrap a path in a ``FolderSource``; return source objects unchanged."""
    return (
        source
        if isinstance(source, FolderSource | JdbcSource)
        else FolderSource(str(source))
    )


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read an input table with its declared schema. Raises ``SchemaError`` on a mismatch."""
    return conform_to_schema(as_source(source).read(spark, table), table)

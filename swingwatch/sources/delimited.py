"""Parse lines of CSV exports into typed rows."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampType,
)

from swingwatch.operators.joins import lookup_join
from swingwatch.sources.shared import materialize, unsorted_writes

# A full ISO 8601 timestamp with up to microsecond precision. UTC is assumed if there is no offset.
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d(?::?\d\d)?)?"
)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``line`` of each ``file`` into the schema's columns and an ``is_valid`` flag.

    A line is valid if it has the expected number of fields and each is either empty (null) or an
    exact literal of its type: nothing is rounded, defaulted or skipped. Fields may be quoted.
    Each file must have a header matching the schema, which is dropped, and no conflicting header.
    Otherwise its column mapping is unknown and all of its lines are invalid.

    Only invalid lines keep their raw text. Rows are partitioned by ``is_valid``, so filtering on
    it prunes the other partition. The input is scanned once, or twice if a header check fails.
    """
    input_stats = Observation()
    accepted_stats = Observation()
    parsed = _with_parsed_fields(
        lines.observe(input_stats, F.size(F.collect_set("file")).alias("files")), schema
    )
    with unsorted_writes(lines.sparkSession, folders=2):
        materialized = materialize(parsed, "is_valid")
    valid = materialized.where("is_valid")
    malformed = materialized.where("NOT is_valid")

    # Column names never parse as values, so every header is among the malformed lines.
    line = F.col("line")
    is_header = line.rlike(
        "(?i)^" + ",".join(f'"?{name}"?' for name in schema.names) + r"\z"
    )
    is_header_candidate = line.rlike(
        rf"(?i)^(?=\D*\z).*\b(?:{'|'.join(schema.names)})\b"
    )
    headers = (
        malformed.where(is_header_candidate)
        .groupBy("file")
        .agg(F.every(is_header).alias("fits"))
    )
    accepted_files = materialize(
        headers.where("fits").observe(accepted_stats, F.count("*").alias("files"))
    )

    invalid = lookup_join(
        malformed.where(~is_header), accepted_files, "file", "semi", spread_by=["line"]
    )
    if accepted_stats.get["files"] != input_stats.get["files"]:
        valid = lookup_join(
            valid, accepted_files, "file", "semi", spread_by=schema.names
        )
        rejected = lookup_join(
            lines, accepted_files, "file", "anti", spread_by=["line"]
        )
        invalid = invalid.unionByName(rejected, allowMissingColumns=True)
    return valid.withColumn("is_valid", F.lit(True)).unionByName(
        invalid.withColumn("is_valid", F.lit(False)), allowMissingColumns=True
    )


def _with_parsed_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Validate each line independently and replace the text of valid lines with parsed fields."""
    line = F.col("line")
    field_patterns = (_pattern_for_type(field.dataType) for field in schema)
    line_pattern = (
        "^"
        + ",".join(f'(?:{pattern}|"(?:{pattern})?")?' for pattern in field_patterns)
        + r"\z"
    )
    options = {"columnNameOfCorruptRecord": "malformed", "timeZone": "UTC"}
    matched_line = F.when(line.rlike(line_pattern), line)
    fields = F.from_csv(matched_line, f"{schema.toDDL()}, malformed STRING", options)
    is_valid = F.isnotnull("fields") & F.isnull("fields.malformed")
    parsed = lines.withColumn("fields", fields).withColumn(
        "line", F.when(~is_valid, line)
    )
    return parsed.select(*lines.columns, "fields.*", is_valid.alias("is_valid")).drop(
        "malformed"
    )


def _pattern_for_type(data_type: DataType) -> str:
    match data_type:
        case IntegralType():
            return r"[+-]?\d+"
        case DecimalType(scale=scale):
            return rf"[+-]?(?=\.?\d)\d*+(?:\.\d{{0,{scale}}}0*+)?"
        case TimestampType():
            return _TIMESTAMP_PATTERN
    raise TypeError(f"no exact spelling is defined for {data_type.simpleString()}")

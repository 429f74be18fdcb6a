"""Schema definitions and validation for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

FACT_TABLE = "fact_claim"
RESPONSES_TABLE = "responses"

# Maps each of the ten dimensions to the fact table foreign key that references its first column.
FACT_FOREIGN_KEYS = {
    "dim_date": "dimdatereceivedkey",
    "dim_client": "dimclientkey",
    "dim_claim_eligible": "dimclaimeligiblekey",
    "dim_discount_method": "dimdiscountmethodkey",
    "dim_provider": "dimproviderkey",
    "dim_service_type_category": "dimservicetypecategorykey",
    "dim_network": "dimnetworkkey",
    "dim_product": "dimproductkey",
    "dim_claim_type": "dimclaimtypekey",
    "dim_claim_status": "dimclaimstatuskey",
}
STAR_TABLES = (FACT_TABLE, *FACT_FOREIGN_KEYS)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _dimension_schema(key: str, *attributes: str) -> StructType:
    return _build_schema(**{key: LongType()}, **dict.fromkeys(attributes, StringType()))


SCHEMAS = {
    FACT_TABLE: _build_schema(
        claimkey=LongType(),
        **dict.fromkeys(FACT_FOREIGN_KEYS.values(), LongType()),
        claimcount=LongType(),
        cmallowed=DecimalType(18, 2),
        loadedat=TimestampType(),
    ),
    "dim_date": _build_schema(
        dimdatekey=LongType(),
        dateday=DateType(),
        dateweekid=IntegerType(),
        datemonthid=IntegerType(),
    ),
    "dim_client": _dimension_schema(
        "dimclientkey", "clientname", "clientparentnameshort"
    ),
    "dim_claim_eligible": _dimension_schema("dimclaimeligiblekey", "claimeligible"),
    "dim_discount_method": _dimension_schema("dimdiscountmethodkey", "discountmethod"),
    "dim_provider": _dimension_schema("dimproviderkey", "providername"),
    "dim_service_type_category": _dimension_schema(
        "dimservicetypecategorykey", "servicetypecategory"
    ),
    "dim_network": _dimension_schema("dimnetworkkey", "network"),
    "dim_product": _dimension_schema("dimproductkey", "product"),
    "dim_claim_type": _dimension_schema("dimclaimtypekey", "claimtype"),
    "dim_claim_status": _dimension_schema("dimclaimstatuskey", "claimstatus"),
    RESPONSES_TABLE: _build_schema(
        response_id=LongType(),
        url=StringType(),
        status_code=IntegerType(),
        content_type=StringType(),
        body=StringType(),
        error=StringType(),
        redirect_url=StringType(),
        fetched_at=TimestampType(),
    ),
}

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), IntegerType(), LongType()]


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the table's declared columns in order and cast them to their declared types.

    Column names are matched case-insensitively. Narrower numeric types are upcast, and timestamps
    without a time zone are treated as UTC. Any other mismatch raises ``SchemaError``, whereas
    reading with an explicit schema would silently fill missing columns with nulls.
    """
    expected_schema = SCHEMAS[table]
    if df.schema == expected_schema:
        return df
    actual_fields = {field.name.lower(): field for field in df.schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_fields:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(
            actual_fields[field.name].dataType, field.dataType
        ):
            actual = actual_fields[field.name].dataType
            expected = field.dataType
            errors.append(
                f"column {field.name} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.selectExpr(
        *(
            _build_cast_expr(actual_fields[field.name], field)
            for field in expected_schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if actual in _INTEGERS_BY_WIDTH and expected in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(actual) <= _INTEGERS_BY_WIDTH.index(expected)
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= expected.precision - expected.scale
        )
        return integer_digits_fit and actual.scale <= expected.scale
    return actual == expected or (actual, expected) == (
        TimestampNTZType(),
        TimestampType(),
    )


def _build_cast_expr(actual: StructField, expected: StructField) -> str:
    expr = actual.name
    if actual.dataType == TimestampNTZType():
        expr = f"concat(CAST({expr} AS STRING), 'Z')"
    return f"CAST({expr} AS {expected.dataType.simpleString()}) AS {expected.name}"

"""Helpers for writing small input tables. All test clients, claims and pages are synthetic."""

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from swingwatch.run_dates import date_range
from swingwatch.sources.schemas import (
    FACT_TABLE,
    FACT_FOREIGN_KEYS,
    RESPONSES_TABLE,
    SCHEMAS,
)

LISTS_BASE_URL = "https://lists.example.org/"
STATS_BASE_URL = "https://stats.example.org/"
FIRST_FETCH_TIME = datetime(2024, 6, 1, tzinfo=UTC)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Write tuples to a single Parquet file using the table's schema."""
    schema = to_arrow_schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def read_rows(directory: str, table: str) -> list[tuple]:
    """Read a table's rows as tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{directory}/{table}.parquet").to_pylist()
    ]


def write_tables(directory: Path, tables: dict[str, Iterable[tuple]]) -> str:
    """Write the tables to a directory and return its path."""
    for table, rows in tables.items():
        write_rows(Path(directory) / f"{table}.parquet", table, rows)
    return str(directory)


def date_key(day: date) -> int:
    """Return the YYYYMMDD key used by the test date dimension."""
    return int(day.strftime("%Y%m%d"))


def make_date_dimension() -> list[tuple]:
    """Build date dimension rows with ISO week IDs."""
    return [
        (date_key(day), day, int(day.strftime("%G%V")), int(day.strftime("%Y%m")))
        for day in date_range(date(2022, 11, 1), date(2024, 12, 31))
    ]


@dataclass
class Claim:
    """A fact row specified by dimension labels. ``keys`` overrides individual foreign keys."""

    client: str | None
    product: str | None
    day: str
    amount: int | str | None
    count: int | None = 1
    eligibility: str | None = "Eligible"
    key: int | None = None
    loaded: str | None = None
    keys: dict[str, int | None] = field(default_factory=dict)


def write_claims(
    directory: Path, claims: list[Claim], **extra_rows: list[tuple]
) -> str:
    """Write the claims as a star schema. Code and provider dimensions use keys 1 to 20."""
    dim_labels = {
        table: list(dict.fromkeys(getattr(claim, attribute) for claim in claims))
        for table, attribute in [
            ("dim_client", "client"),
            ("dim_product", "product"),
            ("dim_claim_eligible", "eligibility"),
        ]
    }
    tables = {
        table: [(key, f"code {key}") for key in range(1, 21)]
        for table in FACT_FOREIGN_KEYS
    }
    tables |= {
        table: list(enumerate(labels, start=1)) for table, labels in dim_labels.items()
    }
    tables["dim_client"] = [
        (key, f"account {key}", name) for key, name in tables["dim_client"]
    ]
    tables["dim_date"], tables[FACT_TABLE] = make_date_dimension(), []
    for row_id, claim in enumerate(claims, start=1):
        foreign_keys = dict.fromkeys(FACT_FOREIGN_KEYS.values(), 1) | {
            "dimdatereceivedkey": date_key(date.fromisoformat(claim.day)),
            "dimclientkey": dim_labels["dim_client"].index(claim.client) + 1,
            "dimproductkey": dim_labels["dim_product"].index(claim.product) + 1,
            "dimclaimeligiblekey": dim_labels["dim_claim_eligible"].index(
                claim.eligibility
            )
            + 1,
            **claim.keys,
        }
        amount = None if claim.amount is None else Decimal(claim.amount)
        loaded_at = parse_utc(claim.loaded or f"{claim.day}T12:00")
        tables[FACT_TABLE].append(
            (
                claim.key or row_id,
                *foreign_keys.values(),
                claim.count,
                amount,
                loaded_at,
            )
        )
    for table, rows in extra_rows.items():
        tables[table] += rows
    return write_tables(directory, tables)


@dataclass
class Response:
    """A response log record. By default, fetch timestamps increase with row order."""

    url: str
    body: str | None = ""
    status: int | None = 200
    content_type: str | None = "text/html"
    error: str | None = None
    redirect: str | None = None
    fetched: str | None = None
    id: int | None = None

    def row(self, row_id: int) -> tuple:
        """Convert to a response log row, using ``row_id`` as the default response ID."""
        row_id = self.id or row_id
        fetched_at = (
            parse_utc(self.fetched)
            if self.fetched
            else FIRST_FETCH_TIME + timedelta(minutes=row_id)
        )
        result_fields = (
            self.status,
            self.content_type,
            self.body,
            self.error,
            self.redirect,
        )
        return row_id, self.url, *result_fields, fetched_at


def write_responses(directory: Path, responses: list[Response]) -> str:
    """Write a response log."""
    rows = [response.row(row_id) for row_id, response in enumerate(responses, start=1)]
    return write_tables(directory, {RESPONSES_TABLE: rows})


def make_list_page(page: str, *names: str, **overrides) -> Response:
    """Build a list page response with one item per name."""
    items = "".join(f"<li>{name}</li>" for name in names)
    return Response(LISTS_BASE_URL + page, f"<ul>{items}</ul>", **overrides)


def make_stats_page(name: str, views: int | str, **overrides) -> Response:
    """Build a statistics page response for the given name."""
    body = f'<a href="/">Home</a><a href="?latest-60">{views}</a>'
    return Response(STATS_BASE_URL + name, body, **overrides)

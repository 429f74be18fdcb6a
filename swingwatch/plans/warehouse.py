"""The claims star schema, with the join and aggregation logic shared by all claim jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.concurrency import run_concurrently
from swingwatch.functions.dates import in_trailing_window
from swingwatch.functions.measures import MONEY_TYPE
from swingwatch.functions.products import product_group
from swingwatch.operators.joins import Dimension, lookup_join, star_join
from swingwatch.operators.ordering import latest_per_key
from swingwatch.operators.partitioning import can_broadcast
from swingwatch.run_dates import WINDOW_DAYS
from swingwatch.sources.schemas import FACT_TABLE, FACT_FOREIGN_KEYS, SCHEMAS
from swingwatch.sources.shared import materialize
from swingwatch.sources.tables import JdbcSource, Source, read_table

# Only claims with this eligibility label count towards volume.
ELIGIBLE = "Eligible"

CLIENT_PRODUCT_KEYS = ("client", "product")
MEASURES = ("claims", "charges")

# Maps each dimension's source columns to their reporting names. Dimensions are listed in join
# order: the most selective first, and the two that grow with the business last.
DIMENSION_LABELS = {
    "dim_date": {"dateday": "day", "dateweekid": "week_id", "datemonthid": "month_id"},
    "dim_claim_eligible": {"claimeligible": "eligibility"},
    "dim_product": {"product": "product"},
    "dim_discount_method": {"discountmethod": "discountmethod"},
    "dim_service_type_category": {"servicetypecategory": "servicetypecategory"},
    "dim_network": {"network": "network"},
    "dim_claim_type": {"claimtype": "claimtype"},
    "dim_claim_status": {"claimstatus": "claimstatus"},
    "dim_provider": {},
    "dim_client": {"clientparentnameshort": "client"},
}


def is_eligible() -> Column:
    """Return a null-safe predicate for whether a joined claim counts towards volume."""
    return F.col("eligibility").eqNullSafe(ELIGIBLE)


def get_latest_claim_versions(facts_df: DataFrame) -> DataFrame:
    """Return the most recently loaded version of each claim."""
    return latest_per_key(facts_df, ["claimkey"], ["loadedat"])


def read_dimension(spark: SparkSession, source: Source, table: str) -> Dimension:
    """Read a dimension, renaming its key to match the fact table and labels to reporting names."""
    aliases = {
        SCHEMAS[table].names[0]: FACT_FOREIGN_KEYS[table],
        **DIMENSION_LABELS[table],
    }
    df = read_table(spark, source, table)
    df = df.selectExpr(*(f"{old} AS {new}" for old, new in aliases.items()))
    if isinstance(source, JdbcSource):
        # JDBC gives Spark no size statistics, and pushed-down label filters would use the
        # database's collation.
        df = materialize(df)
    return Dimension(df, FACT_FOREIGN_KEYS[table])


@dataclass(frozen=True)
class Warehouse:
    """The claims fact table and its ten dimensions, keyed by table name."""

    facts: DataFrame
    dimensions: Mapping[str, Dimension]

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Warehouse:
        """Open the eleven tables. Raises ``SchemaError`` for a missing column or type mismatch."""

        def load_table(table: str) -> DataFrame | Dimension:
            return (read_table if table == FACT_TABLE else read_dimension)(
                spark, source, table
            )

        facts_df, *dimensions = run_concurrently(
            spark, load_table, [FACT_TABLE, *DIMENSION_LABELS]
        )
        return cls(facts_df, dict(zip(DIMENSION_LABELS, dimensions)))

    def with_facts(self, facts_df: DataFrame) -> Warehouse:
        """Return a copy with the fact table replaced, for example by a single batch."""
        return replace(self, facts=facts_df)

    def with_dimension(self, table: str, dim_df: DataFrame) -> Warehouse:
        """Return a copy with one dimension table replaced."""
        dimension = Dimension(dim_df, FACT_FOREIGN_KEYS[table])
        return replace(self, dimensions={**self.dimensions, table: dimension})

    def received(self, condition: Column) -> Warehouse:
        """Filter claims by a condition on ``day``, ``week_id`` or ``month_id``.

        A predicate on the date dimension cannot be pushed down to the fact scan. A range filter on
        the matching date keys can, pruning partitions and row groups or filtering in the database.
        """
        dates_df, date_key = self.dimensions["dim_date"]
        dates_df = dates_df.where(condition)
        min_key, max_key = (
            dates_df.coalesce(1).agg(F.min(date_key), F.max(date_key)).first()
        )
        facts_df = self.facts.where(
            F.col(date_key).between(F.lit(min_key), F.lit(max_key))
        )
        return self.with_facts(facts_df).with_dimension("dim_date", dates_df)

    def between(self, start_date: date, end_date: date) -> Warehouse:
        """Filter to claims received from ``start_date`` to ``end_date``, inclusive."""
        return self.received(F.col("day").between(start_date, end_date))

    def trailing(self, run_date: date, window_days: int = WINDOW_DAYS) -> Warehouse:
        """Filter to claims received in the trailing window ending on ``run_date``."""
        return self.received(in_trailing_window("day", run_date, window_days))

    def claims(self) -> Claims:
        """Return the facts that match all ten dimensions. Duplicate dimension keys fan out rows."""
        non_client_dims = [
            dimension
            for name, dimension in self.dimensions.items()
            if name != "dim_client"
        ]
        joined_df = star_join(self.facts, non_client_dims).withColumn(
            "product_group", product_group()
        )
        return Claims(joined_df, self)

    def eligible_claims(self) -> Claims:
        """Return the eligible claims, which count towards volume."""
        eligible_df = self.dimensions["dim_claim_eligible"].rows.where(is_eligible())
        return self.with_dimension("dim_claim_eligible", eligible_df).claims()


@dataclass(frozen=True)
class Claims:
    """Joined claims with the final join, from account to ``client``, deferred.

    Deferring it lets ``totals`` pre-aggregate to one row per account and group when the accounts
    table is too large to broadcast, so high-volume accounts do not skew the join. ``where`` and
    ``with_columns`` can reference every column except ``client``.
    """

    by_account: DataFrame
    warehouse: Warehouse

    def where(self, condition: Column) -> Claims:
        """Filter to claims that meet the condition."""
        return replace(self, by_account=self.by_account.where(condition))

    def with_columns(self, **columns: Column) -> Claims:
        """Return a copy with columns added or replaced."""
        return replace(self, by_account=self.by_account.withColumns(columns))

    def rows(self) -> DataFrame:
        """Join the client dimension and return row-level claims with all labels."""
        accounts_df, join_key = self.warehouse.dimensions["dim_client"]
        facts_df = self.warehouse.facts
        return lookup_join(
            self.by_account,
            accounts_df,
            join_key,
            spread_by=["claimkey"],
            origin=facts_df,
        )

    def totals(self, *keys: str, **measures: Column) -> DataFrame:
        """Aggregate the claims by ``keys``.

        Returns ``fact_rows``, ``claims``, ``charges``, ``last_loaded`` and sums of ``measures``.
        A sum is null if all its inputs are null. Spark prunes aggregates that a job does not use.
        """
        measures = {
            "claims": F.col("claimcount"),
            "charges": F.col("cmallowed"),
            **measures,
        }
        aggregates = _build_aggregates(F.count("*"), F.max("loadedat"), measures)
        accounts_df, account_key = self.warehouse.dimensions["dim_client"]
        # Pre-aggregating by account and provider would barely reduce the row count.
        if can_broadcast(accounts_df) or "dimproviderkey" in keys:
            joined_df = self.rows()
        else:
            other_keys = [key for key in keys if key not in ("client", account_key)]
            subtotals_df = self.by_account.groupBy(account_key, *other_keys).agg(
                *aggregates
            )
            joined_df = subtotals_df.join(accounts_df, account_key)
            partial_sums = {name: F.col(name) for name in measures}
            aggregates = _build_aggregates(
                F.sum("fact_rows"), F.max("last_loaded"), partial_sums
            )
        totals_df = joined_df.groupBy(*keys).agg(*aggregates)
        return totals_df.withColumn("charges", F.col("charges").cast(MONEY_TYPE))


def _build_aggregates(
    row_count: Column, last_loaded: Column, measures: Mapping[str, Column]
) -> Sequence[Column]:
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    return [row_count.alias("fact_rows"), *sums, last_loaded.alias("last_loaded")]

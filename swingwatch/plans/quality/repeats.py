"""Detect duplicate and resubmitted claims."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.functions.measures import to_money, total
from swingwatch.operators.joins import star_join
from swingwatch.operators.ordering import with_previous_event, with_range_bucket
from swingwatch.plans.warehouse import (
    CLIENT_PRODUCT_KEYS,
    Warehouse,
    get_latest_claim_versions,
    read_dimension,
)
from swingwatch.run_dates import DEFAULT_RUN_DATE, WINDOW_DAYS
from swingwatch.sources.schemas import FACT_TABLE
from swingwatch.sources.tables import Source, read_table

# Claims that match on these columns are treated as the same bill.
DUPLICATE_BILL_KEYS = (
    "dimclientkey",
    "dimproviderkey",
    "dimproductkey",
    "dimservicetypecategorykey",
    "cmallowed",
)


def deduplicate_warehouse(warehouse: Warehouse) -> Warehouse:
    """Keep the latest version of each claim and one row per account and per provider.

    An account with multiple parents is assigned to the one whose name sorts first.
    """
    accounts_df, account_key = warehouse.dimensions["dim_client"]
    parents_df = accounts_df.groupBy(account_key).agg(F.min("client").alias("client"))
    providers_df = warehouse.dimensions["dim_provider"].rows.distinct()
    return (
        warehouse.with_facts(get_latest_claim_versions(warehouse.facts))
        .with_dimension("dim_client", parents_df)
        .with_dimension("dim_provider", providers_df)
    )


def repeat_inflation(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Compare monthly totals before and after deduplicating claims and dimension keys."""
    keys = [*CLIENT_PRODUCT_KEYS, "month_id"]

    def compute_totals(warehouse: Warehouse, prefix: str) -> DataFrame:
        monthly_df = (
            warehouse.trailing(run_date, window_days).eligible_claims().totals(*keys)
        )
        return monthly_df.selectExpr(
            *keys, f"fact_rows AS {prefix}_rows", f"charges AS {prefix}_charges"
        )

    warehouse = Warehouse.open(spark, source)
    reported_df = compute_totals(warehouse, "reported")
    clean_df = compute_totals(deduplicate_warehouse(warehouse), "clean")
    return (
        reported_df.unionByName(clean_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            total("reported_rows").alias("reported_rows"),
            total("clean_rows").alias("clean_rows"),
            to_money(F.sum("reported_charges")).alias("reported_charges"),
            to_money(F.sum("clean_charges")).alias("clean_charges"),
        )
        .withColumn(
            "excess_charges",
            to_money(F.col("reported_charges") - F.col("clean_charges")),
        )
    )


def resubmitted_claims(
    spark: SparkSession, source: Source, *, max_gap_days: int = 7
) -> DataFrame:
    """Return bills resubmitted within ``max_gap_days``, with their new and previous claim keys."""
    date_dim = read_dimension(spark, source, "dim_date")
    facts_df = read_table(spark, source, FACT_TABLE).select(
        "claimkey", "loadedat", date_dim.key, *DUPLICATE_BILL_KEYS
    )
    dated_claims_df = star_join(get_latest_claim_versions(facts_df), [date_dim])
    bills_df = (
        dated_claims_df.select("claimkey", "day", *DUPLICATE_BILL_KEYS)
        .dropna()
        .where(F.col("cmallowed") > 0)
    )
    order_cols = ["day", "claimkey"]
    bucketed_df = with_range_bucket(bills_df, "claimkey", like=facts_df)
    bucket = F.struct("day", "range")
    gap_days = F.date_diff("day", "previous.day")
    return (
        with_previous_event(
            bucketed_df, DUPLICATE_BILL_KEYS, order_cols, order_cols, bucket
        )
        .where(gap_days <= max_gap_days)
        .select(
            "claimkey",
            F.col("previous.claimkey").alias("previous_claimkey"),
            "dimclientkey",
            "day",
            gap_days.alias("gap_days"),
            "cmallowed",
        )
    )

"""Claim volume breakdowns: subtotals, shares, rates and gap-filled time series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swingwatch.functions.dates import month_id
from swingwatch.functions.measures import MONEY_TYPE, to_money, ratio, total
from swingwatch.functions.text import normalise_label
from swingwatch.operators.ordering import top_k_per_group
from swingwatch.operators.periods import fill_gaps
from swingwatch.plans.volume.series import load_window_claims
from swingwatch.plans.warehouse import (
    ELIGIBLE,
    CLIENT_PRODUCT_KEYS,
    Warehouse,
    is_eligible,
)
from swingwatch.run_dates import (
    DEFAULT_RUN_DATE,
    WINDOW_DAYS,
    history_start,
    month_end,
    month_start,
)
from swingwatch.sources.tables import Source

ROLLUP_LEVELS = ("month_id", "product_group", "product", "client")
MIX_ATTRIBUTES = (
    "discountmethod",
    "servicetypecategory",
    "network",
    "claimtype",
    "claimstatus",
)


def collated_monthly_volume(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Aggregate monthly volume, emulating a collation that ignores case and trailing spaces.

    ``spellings`` is the number of distinct raw client-product pairs merged into each row.
    """
    claims = Warehouse.open(spark, source).trailing(run_date, window_days).claims()
    claims = claims.where(normalise_label("eligibility") == ELIGIBLE.lower())
    normalised_keys = [normalise_label(key).alias(key) for key in CLIENT_PRODUCT_KEYS]
    return (
        claims.totals(*CLIENT_PRODUCT_KEYS, "month_id")
        .groupBy(*normalised_keys, "month_id")
        .agg(
            F.sum("claims").alias("claims"),
            F.sum("charges").cast(MONEY_TYPE).alias("charges"),
            F.count("*").alias("spellings"),
        )
    )


def calendar_month_volume(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return gap-filled volume for complete months, with prior-month and prior-year charges.

    Each client-product series begins at its first active month since the start of the prior year.
    """
    warehouse = Warehouse.open(spark, source)
    claims = warehouse.between(
        history_start(run_date), month_end(run_date, -1)
    ).eligible_claims()
    monthly_df = claims.with_columns(month=F.trunc("day", "month")).totals(
        *CLIENT_PRODUCT_KEYS, "month"
    )
    last_month = month_start(run_date, -1)
    history_df = fill_gaps(
        monthly_df,
        CLIENT_PRODUCT_KEYS,
        "month",
        ["claims", "charges"],
        last_month,
        unit="month",
    )
    month_window = Window.partitionBy(*CLIENT_PRODUCT_KEYS).orderBy("month")
    return history_df.select(
        *CLIENT_PRODUCT_KEYS,
        month_id("month").alias("month_id"),
        "observed",
        "claims",
        "charges",
        F.lag("charges", 1).over(month_window).alias("charges_prev"),
        F.lag("charges", 12).over(month_window).alias("charges_year_ago"),
    )


def volume_rollup(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Roll up the trailing window by month, product group, product and client, with a grand total.

    ``depth`` is the number of grouping levels in a row, which distinguishes subtotals from null
    labels. Pre-aggregating at the finest grain avoids expanding every claim once per level.
    """
    totals_df = load_window_claims(spark, source, run_date, window_days).totals(
        *ROLLUP_LEVELS
    )
    rollup_df = totals_df.rollup(*ROLLUP_LEVELS).agg(
        (len(ROLLUP_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
        total("fact_rows").alias("fact_rows"),
        total("claims").alias("claims"),
        to_money(F.sum("charges")).alias("charges"),
    )
    return rollup_df.select("depth", *ROLLUP_LEVELS, "fact_rows", "claims", "charges")


def monthly_eligibility_rates(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Compute the monthly eligibility rate per client and product.

    The rate distinguishes a drop in volume from an increase in rejections.
    """
    claims = Warehouse.open(spark, source).trailing(run_date, window_days).claims()
    monthly_df = claims.totals(
        *CLIENT_PRODUCT_KEYS,
        "month_id",
        eligible_rows=is_eligible().cast("int"),
        excluded_charges=F.when(~is_eligible(), F.col("cmallowed")),
    )
    rate = ratio("eligible_rows", "fact_rows")
    return monthly_df.select(
        *CLIENT_PRODUCT_KEYS,
        "month_id",
        "fact_rows",
        "eligible_rows",
        to_money("excluded_charges").alias("excluded_charges"),
        rate.alias("eligible_rate"),
        F.lag(rate)
        .over(Window.partitionBy(*CLIENT_PRODUCT_KEYS).orderBy("month_id"))
        .alias("rate_prev"),
    )


def top_clients_by_group(
    spark: SparkSession, source: Source, *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` clients by charges per product group and month, with their shares."""
    group_keys = ["month_id", "product_group"]
    claims = (
        Warehouse.open(spark, source).eligible_claims().where(F.isnotnull("month_id"))
    )
    client_totals_df = claims.totals(*group_keys, "client").withColumn(
        "charges", to_money("charges")
    )
    group_totals_df = client_totals_df.groupBy(*group_keys).agg(
        F.sum("charges").alias("group_charges")
    )
    top_clients_df = top_k_per_group(
        client_totals_df,
        group_keys,
        [F.desc("charges"), F.asc_nulls_first("client")],
        k,
    )
    return top_clients_df.join(group_totals_df, group_keys).select(
        *group_keys,
        "place",
        "client",
        "charges",
        ratio("charges", "group_charges").alias("share"),
    )


def claim_mix_shift(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare each product group's charge mix by claim attribute for last month and this month."""
    warehouse = Warehouse.open(spark, source).between(
        month_start(run_date, -1), run_date
    )
    is_current = F.col("day") >= month_start(run_date)
    claims_df = warehouse.eligible_claims().with_columns(is_current=is_current).rows()
    unpivoted_df = claims_df.unpivot(
        ["product_group", "is_current", "cmallowed"],
        list(MIX_ATTRIBUTES),
        "attribute",
        "label",
    )
    mix_df = unpivoted_df.groupBy("product_group", "attribute", "label").agg(
        to_money(F.sum(F.when(~F.col("is_current"), F.col("cmallowed")))).alias(
            "charges_prev"
        ),
        to_money(F.sum(F.when(F.col("is_current"), F.col("cmallowed")))).alias(
            "charges"
        ),
    )
    attribute_window = Window.partitionBy("product_group", "attribute")
    return mix_df.withColumns(
        {
            "share_prev": ratio(
                "charges_prev", F.sum("charges_prev").over(attribute_window)
            ),
            "share": ratio("charges", F.sum("charges").over(attribute_window)),
        }
    )

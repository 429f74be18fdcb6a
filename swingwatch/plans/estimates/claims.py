"""Approximate aggregations over the full history of eligible claims."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.plans.warehouse import Warehouse
from swingwatch.sources.shared import resolve_output_folder
from swingwatch.sources.stored import publish
from swingwatch.sources.tables import Source

# A HyperLogLog sketch of 2^13 registers takes at most 8 KB and has a standard error of about 1.2%.
SKETCH_BITS = 13

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size takes at most about 100 KB and has a rank error of about 0.07%.
QUANTILE_SKETCH_SIZE = 4096


def approx_active_providers(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct billing providers per client and month, with a null month for all months.

    One HyperLogLog sketch is stored per client and month. The overall counts come from merging the
    stored sketches; any other range of months can be merged likewise without rescanning the claims.
    """
    claims = (
        Warehouse.open(spark, source).eligible_claims().where(F.isnotnull("month_id"))
    )
    sketch = F.hll_sketch_agg("dimproviderkey", SKETCH_BITS).alias("sketch")
    monthly_df = claims.rows().groupBy("client", "month_id").agg(sketch)
    stored_df = publish(
        monthly_df, resolve_output_folder(spark, output, "approx_active_providers")
    )
    overall_df = stored_df.groupBy("client").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return stored_df.unionByName(overall_df, allowMissingColumns=True).select(
        "client", "month_id", F.hll_sketch_estimate("sketch").alias("providers")
    )


def approx_charge_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper percentiles of allowed amounts per product and month.

    A broad price change shifts the median; a few large claims affect only the upper percentiles.
    """
    has_amount = F.isnotnull("month_id") & F.isnotnull("cmallowed")
    claims = Warehouse.open(spark, source).eligible_claims().where(has_amount)
    # Sketch integer cents, because doubles would lose precision on very large amounts.
    cents = (F.col("cmallowed") * 100).cast("bigint")
    sketch = F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch")
    sketches_df = (
        claims.rows()
        .groupBy("product", "month_id")
        .agg(F.count("*").alias("amounts"), sketch)
    )

    def get_quantile(name: str) -> Column:
        quantile_cents = F.kll_sketch_get_quantile_bigint(
            "sketch", F.lit(QUANTILES[name])
        )
        return (
            (quantile_cents.cast("decimal(18,0)") / 100)
            .cast("decimal(18,2)")
            .alias(name)
        )

    return sketches_df.select(
        "product", "month_id", "amounts", *map(get_quantile, QUANTILES)
    )


def approx_heavy_providers(
    spark: SparkSession, source: Source, *, min_share: float = 0.005
) -> DataFrame:
    """Return the providers with at least ``min_share`` of a product group's claim rows.

    Counts are partially aggregated in each task before the shuffle by provider, so exact counts
    cost little more than a sketch would.
    """
    claims = Warehouse.open(spark, source).eligible_claims()
    provider_counts_df = claims.totals("product_group", "dimproviderkey").selectExpr(
        "product_group", "dimproviderkey", "fact_rows AS provider_rows"
    )
    group_counts_df = provider_counts_df.groupBy("product_group").agg(
        F.sum("provider_rows").alias("group_rows")
    )
    # Safe to broadcast: there is one row per product group, and only three groups.
    joined_df = provider_counts_df.join(F.broadcast(group_counts_df), "product_group")
    return joined_df.where(F.col("provider_rows") / F.col("group_rows") >= min_share)

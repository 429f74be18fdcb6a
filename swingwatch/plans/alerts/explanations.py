"""Root cause analysis for monthly alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.functions.measures import SWING_THRESHOLD, to_money, ratio
from swingwatch.operators.joins import null_safe_join, lookup_join
from swingwatch.operators.ordering import top_k_per_group
from swingwatch.operators.periods import sum_by_keys, with_previous
from swingwatch.plans.alerts.reports import compute_monthly_flags
from swingwatch.plans.volume.series import aggregate_by_month, load_window_claims
from swingwatch.plans.warehouse import MEASURES, CLIENT_PRODUCT_KEYS
from swingwatch.run_dates import DEFAULT_RUN_DATE, WINDOW_DAYS, month_end, month_number
from swingwatch.sources.shared import materialize
from swingwatch.sources.tables import Source


def alert_provider_drivers(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
    threshold: float = SWING_THRESHOLD,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` providers by absolute contribution to each alert's swing.

    A provider's contribution is its projected charges minus its charges in the client-product
    pair's previous active month, so the contributions of all providers sum to the swing.
    """
    keys = [*CLIENT_PRODUCT_KEYS, "month_id", "dimproviderkey"]
    claims = load_window_claims(spark, source, run_date, window_days)
    provider_totals_df = materialize(claims.totals(*keys).select(*keys, *MEASURES))
    monthly_df = sum_by_keys(
        provider_totals_df, [*CLIENT_PRODUCT_KEYS, "month_id"], MEASURES
    )
    lagged_df = with_previous(
        monthly_df, CLIENT_PRODUCT_KEYS, ["month_id"], ["month_id"]
    )
    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(*CLIENT_PRODUCT_KEYS).alias("pair")
    flags_df = materialize(
        compute_monthly_flags(lagged_df, run_date, threshold).select(
            join_key, "month_id_prev"
        )
    )

    is_current_month = F.col("month_id").eqNullSafe(month_number(run_date))
    is_previous_month = F.col("month_id").eqNullSafe(F.col("month_id_prev"))
    projected_charges = F.col("charges") * month_end(run_date).day / run_date.day
    contributions_df = (
        lookup_join(
            provider_totals_df.select(join_key, "*"),
            flags_df,
            "pair",
            spread_by=["dimproviderkey"],
        )
        .where(is_current_month | is_previous_month)
        .groupBy(*CLIENT_PRODUCT_KEYS, "dimproviderkey")
        .agg(
            to_money(F.sum(F.when(is_current_month, F.col("charges")))).alias(
                "charges"
            ),
            to_money(F.sum(F.when(is_previous_month, F.col("charges")))).alias(
                "charges_prev"
            ),
        )
        .withColumn(
            "contribution",
            (projected_charges - F.col("charges_prev")).cast("decimal(30,3)"),
        )
    )
    provider_counts_df = contributions_df.groupBy(*CLIENT_PRODUCT_KEYS).agg(
        F.count("contribution").alias("provider_count")
    )
    top_providers_df = top_k_per_group(
        contributions_df,
        CLIENT_PRODUCT_KEYS,
        [F.abs("contribution").desc(), "dimproviderkey"],
        k,
    )
    ranked_df = top_providers_df.select(
        *CLIENT_PRODUCT_KEYS,
        "place",
        *contributions_df.drop(*CLIENT_PRODUCT_KEYS).columns,
    )
    return null_safe_join(ranked_df, provider_counts_df, CLIENT_PRODUCT_KEYS)


def alert_count_price_split(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Decompose each alert's swing into a claim count effect and a price effect."""
    monthly_df = aggregate_by_month(
        load_window_claims(spark, source, run_date, window_days)
    )
    price = ratio("charges", "claims")
    price_prev = ratio("charges_prev", "claims_prev")
    claims_delta = F.col("claims_projected") - F.col("claims_prev")
    return compute_monthly_flags(monthly_df, run_date, threshold).select(
        *CLIENT_PRODUCT_KEYS,
        (F.col("charges_projected") - F.col("charges_prev").cast("double")).alias(
            "swing"
        ),
        price.alias("price"),
        price_prev.alias("price_prev"),
        F.when(price.isNotNull(), claims_delta * price_prev).alias("count_effect"),
        ((price - price_prev) * F.col("claims_projected")).alias("price_effect"),
    )


def alert_audit_sample(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    window_days: int = WINDOW_DAYS,
    threshold: float = SWING_THRESHOLD,
    sample_size: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return a random sample of each alert's current-month claims for manual review.

    Selects the claims with the smallest key hashes, so the sample is uniform and deterministic for
    a given seed. ``weight`` is the number of claims that each sampled claim represents.
    """
    claims = load_window_claims(spark, source, run_date, window_days)
    flags_df = compute_monthly_flags(
        aggregate_by_month(claims), run_date, threshold
    ).select(*CLIENT_PRODUCT_KEYS)
    current_month_claims = claims.where(F.col("month_id") == month_number(run_date))
    candidates_df = (
        current_month_claims.rows().select(*CLIENT_PRODUCT_KEYS, "claimkey").distinct()
    )
    population_df = candidates_df.groupBy(*CLIENT_PRODUCT_KEYS).agg(
        F.count("claimkey").alias("population")
    )
    hash_order = [F.xxhash64(F.lit(seed), "claimkey"), "claimkey"]
    sample_df = top_k_per_group(
        candidates_df, CLIENT_PRODUCT_KEYS, hash_order, sample_size
    )
    return null_safe_join(
        sample_df,
        null_safe_join(population_df, flags_df, CLIENT_PRODUCT_KEYS, "left_semi"),
        CLIENT_PRODUCT_KEYS,
    ).select(
        *CLIENT_PRODUCT_KEYS,
        F.col("place").alias("draw"),
        "claimkey",
        "population",
        ratio("population", F.least("population", F.lit(sample_size))).alias("weight"),
    )

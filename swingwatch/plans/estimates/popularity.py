"""Approximate popularity percentiles that avoid a global sort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.plans.pages.fetch_log import FetchLog, SiteConfig
from swingwatch.plans.pages.ranking import MISSING_SCORE, score_lookups
from swingwatch.sources.shared import materialize
from swingwatch.sources.tables import Source


def approx_hits_percentile(
    spark: SparkSession,
    source: Source,
    *,
    sites: SiteConfig = SiteConfig(),
    steps: int = 200
) -> DataFrame:
    """Estimate the percentile rank by views of each name that has a view count.

    Approximate quantiles split the counts into ``steps`` equal-frequency buckets. A name's
    percentile is the fraction of buckets whose midpoint is at or below its count. The maximum
    error is about half a bucket.
    """
    scored_df = score_lookups(FetchLog.open(spark, source, sites).lookups())
    valid_df = materialize(scored_df.where(F.col("hits") != MISSING_SCORE))
    midpoints = [(step + 0.5) / steps for step in range(steps)]
    hits = F.col("hits").cast("double")
    quantiles = valid_df.agg(F.percentile_approx(hits, midpoints)).scalar()
    percentile = F.size(F.filter("cuts", lambda quantile: quantile <= hits)) / steps
    return valid_df.withColumn("cuts", quantiles).select(
        "name", "hits", percentile.alias("percentile")
    )

"""Fallbacks for failed name lookups: redirect resolution and fuzzy matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.functions.responses import MAX_REDIRECTS, is_redirect
from swingwatch.functions.text import normalise_name
from swingwatch.operators.graphs import resolve_chains
from swingwatch.operators.joins import lookup_join
from swingwatch.operators.matching import match_within_one_edit
from swingwatch.plans.pages.fetch_log import (
    FetchLog,
    SiteConfig,
    get_latest_responses,
    parse_view_counts,
)
from swingwatch.sources.shared import materialize
from swingwatch.sources.tables import Source


def redirected_entity_hits(
    spark: SparkSession,
    source: Source,
    *,
    sites: SiteConfig = SiteConfig(),
    max_redirects: int = MAX_REDIRECTS,
) -> DataFrame:
    """Return page views for every listed name, following stored redirects like an HTTP client.

    Redirect loops and chains longer than ``max_redirects`` get the status ``too_many_redirects``.
    """
    log = FetchLog.open(spark, source, sites)
    target = F.when(is_redirect(), F.col("redirect_url")).alias("target")
    view_counts = parse_view_counts(get_latest_responses(log.responses), sites)
    pages = materialize(view_counts.select("url", "status", "hits", target))
    resolved = resolve_chains(
        pages.selectExpr("url AS source", "target").dropna(), max_redirects
    )
    name_urls = log.names().withColumn("source", sites.lookup_url())
    name_redirects = name_urls.join(
        resolved.withColumn("is_redirected", F.lit(True)), "source", "left"
    )
    is_direct = F.isnull("is_redirected")
    final_urls = name_redirects.select(
        "name",
        F.when(is_direct, F.col("source")).otherwise(F.col("target")).alias("target"),
        F.when(is_direct, 0).otherwise(F.col("hops")).alias("hops"),
    )
    target_counts = pages.selectExpr("url AS target", "status", "hits")
    lookups = lookup_join(
        final_urls, target_counts, "target", "left", spread_by=["name"], origin=resolved
    )
    failure_status = F.when(F.isnull("target"), "too_many_redirects").otherwise(
        "fetch_error"
    )
    status = F.coalesce("status", failure_status).alias("status")
    return lookups.select(
        "name", F.col("target").alias("final_url"), "hops", status, "hits"
    )


def missed_name_matches(
    spark: SparkSession, source: Source, *, sites: SiteConfig = SiteConfig()
) -> DataFrame:
    """Fuzzy match each name whose lookup failed to a listed name whose lookup succeeded.

    Names are normalised for case, Unicode form and whitespace, and may differ by one edit.
    Candidates are ranked by smallest edit distance, then most views, then name ascending.
    """
    lookups = FetchLog.open(spark, source, sites).lookups()
    names = materialize(
        lookups.select("name", "hits", normalise_name("name").alias("text"))
    )
    failed = names.where(F.isnull("hits"))
    # Unlike negation, bitwise NOT reverses the order of all 64-bit integers without overflow.
    sort_key = F.struct(F.bitwise_not("hits").alias("fewer_hits"), "name", "hits")
    candidates = names.where(F.isnotnull("hits")).select(
        "text", sort_key.alias("candidate")
    )
    return failed.join(
        match_within_one_edit(failed, candidates), "text", "left"
    ).selectExpr(
        "name",
        "candidate.name AS match_name",
        "distance",
        "candidate.hits AS match_hits",
    )

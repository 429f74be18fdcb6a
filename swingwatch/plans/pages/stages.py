"""Intermediate tables of the popularity ranking, for tracing a score back to its source page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.functions import html
from swingwatch.functions.responses import is_accepted
from swingwatch.functions.text import parse_count, split_lines
from swingwatch.operators.ordering import top_k
from swingwatch.plans.pages.extraction import (
    html_anchors,
    html_list_items,
    select_response_bodies,
)
from swingwatch.plans.pages.fetch_log import FetchLog, SiteConfig
from swingwatch.plans.pages.ranking import (
    DEFAULT_TOP_K,
    popularity_order,
    count_missing,
    rank_top_names,
    build_report_lines,
    score_lookups,
)
from swingwatch.sources.schemas import RESPONSES_TABLE
from swingwatch.sources.shared import materialize
from swingwatch.sources.tables import Source, read_table


def accepted_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Return all responses that are usable HTML pages, including superseded ones."""
    accepted = read_table(spark, source, RESPONSES_TABLE).where(is_accepted())
    return accepted.select(
        "response_id", "url", "content_type", "fetched_at"
    ).distinct()


def list_item_lines(
    spark: SparkSession, source: Source, *, drop_blank: bool = False
) -> DataFrame:
    """Return the stripped lines of every list item in the stored responses."""
    lines = F.posexplode(split_lines("text", drop_blank)).alias("line_pos", "line")
    return html_list_items(spark, source).select("response_id", "pos", lines)


def lookup_addresses(
    spark: SparkSession, source: Source, *, sites: SiteConfig = SiteConfig()
) -> DataFrame:
    """Return each listed name with its statistics page URL."""
    return (
        FetchLog.open(spark, source, sites)
        .names()
        .withColumn("url", sites.lookup_url())
    )


def view_links(
    spark: SparkSession, source: Source, *, sites: SiteConfig = SiteConfig()
) -> DataFrame:
    """Return all page-view links in the stored responses."""
    return html_anchors(spark, source, sites=sites).where("is_marker").drop("is_marker")


def first_view_links(
    spark: SparkSession, source: Source, *, sites: SiteConfig = SiteConfig()
) -> DataFrame:
    """Return the first page-view link, used for scoring, of each stored response that has one."""
    link = html.first_link(html.links_containing("links.anchors", sites.marker))
    return (
        select_response_bodies(read_table(spark, source, RESPONSES_TABLE))
        .withColumn("links", html.extract_links("body"))
        .withColumn("link", link)
        .where(F.isnotnull("link"))
        .select(
            "response_id",
            "link.href",
            html.element_text("links", F.col("link")).alias("text"),
        )
    )


def view_link_counts(
    spark: SparkSession, source: Source, *, sites: SiteConfig = SiteConfig()
) -> DataFrame:
    """Return the text of each page-view link with its parsed count, or null if parsing fails."""
    links = view_links(spark, source, sites=sites)
    return links.select("response_id", "pos", "text", parse_count("text").alias("hits"))


def name_scores(
    spark: SparkSession, source: Source, *, sites: SiteConfig = SiteConfig()
) -> DataFrame:
    """Return each listed name with its view count, or -1 if the lookup failed."""
    return score_lookups(FetchLog.open(spark, source, sites).lookups())


def miss_count(
    spark: SparkSession, source: Source, *, sites: SiteConfig = SiteConfig()
) -> DataFrame:
    """Count the listed names and the lookup misses among them."""
    scored = name_scores(spark, source, sites=sites)
    return scored.agg(F.count("*").alias("names"), count_missing().alias("misses"))


def ordered_scores(
    spark: SparkSession, source: Source, *, sites: SiteConfig = SiteConfig()
) -> DataFrame:
    """Return all scores in rank order."""
    return materialize(name_scores(spark, source, sites=sites)).orderBy(
        popularity_order()
    )


def top_scores(
    spark: SparkSession,
    source: Source,
    *,
    sites: SiteConfig = SiteConfig(),
    k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` scores with their ranks."""
    return top_k(name_scores(spark, source, sites=sites), popularity_order(), k)


def ranking_text(
    spark: SparkSession,
    source: Source,
    *,
    sites: SiteConfig = SiteConfig(),
    k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the numbered lines of the text report without writing it."""
    return build_report_lines(
        rank_top_names(materialize(name_scores(spark, source, sites=sites)), k)
    )

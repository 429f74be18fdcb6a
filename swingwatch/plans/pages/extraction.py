"""Extract pages, HTML elements and listed names from the response log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.functions import html
from swingwatch.plans.pages.fetch_log import (
    FetchLog,
    SiteConfig,
    deduplicate_responses,
    get_latest_responses,
)
from swingwatch.sources.schemas import RESPONSES_TABLE
from swingwatch.sources.tables import Source, read_table


def select_response_bodies(responses: DataFrame) -> DataFrame:
    """Return ``response_id`` and non-null ``body``, deduplicated and regardless of status."""
    return deduplicate_responses(
        responses.where(F.isnotnull("body")).select("response_id", "body")
    )


def list_items(pages: DataFrame, body_column: str = "body") -> DataFrame:
    """Explode each body into one row per ``li`` element, with its ``pos`` and ``text``."""
    parsed = pages.withColumn("scanned", html.extract_list_items(body_column))
    items = parsed.select("*", F.posexplode("scanned.items").alias("pos", "item"))
    text = html.element_text("scanned", F.col("item")).alias("text")
    return items.select(*pages.drop(body_column).columns, "pos", text)


def anchors(pages: DataFrame, body_column: str = "body") -> DataFrame:
    """Explode each body into one row per ``a`` element, with its ``pos``, ``href`` and ``text``."""
    parsed = pages.withColumn("links", html.extract_links(body_column))
    return parsed.select(
        "*", F.posexplode("links.anchors").alias("pos", "anchor")
    ).select(
        *pages.drop(body_column).columns,
        "pos",
        "anchor.href",
        html.element_text("links", F.col("anchor")).alias("text"),
    )


def page_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return the HTML of each URL's latest response, or the reason it is unavailable."""
    responses = read_table(spark, source, RESPONSES_TABLE)
    # Aggregate separately: a distinct count alongside the bodies would shuffle them twice.
    fetch_counts = responses.groupBy("url").agg(
        F.count_distinct("response_id").alias("fetches")
    )
    pages = get_latest_responses(responses).select(
        "url", "response_id", "outcome", "body"
    )
    return pages.join(fetch_counts, "url")


def html_list_items(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the text of every list item in the stored responses, tolerating malformed HTML."""
    return list_items(
        select_response_bodies(read_table(spark, source, RESPONSES_TABLE))
    )


def html_anchors(
    spark: SparkSession, source: Source, *, sites: SiteConfig = SiteConfig()
) -> DataFrame:
    """Extract the href and text of every link in the stored responses and flag page-view links."""
    links = anchors(select_response_bodies(read_table(spark, source, RESPONSES_TABLE)))
    return links.withColumn("is_marker", html.has_marker("href", sites.marker))


def distinct_names(
    spark: SparkSession, source: Source, *, sites: SiteConfig = SiteConfig()
) -> DataFrame:
    """Return each name on the current list pages with the number of lists that contain it.

    Each stripped line of a list item is a name; a whitespace-only line yields an empty name.
    """
    listings = FetchLog.open(spark, source, sites).listings()
    return listings.groupBy("name").agg(F.count("*").alias("list_count"))

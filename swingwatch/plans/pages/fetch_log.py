"""Shared response log reader for all page jobs.

Parsing a page costs far more than shuffling it, so the log is first reduced to the relevant
responses, with rejected bodies set to null, and only those are parsed. Joins then operate on names
and counts, never on page bodies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.functions import html
from swingwatch.functions.responses import (
    extract_entity_name,
    entity_url,
    fetch_outcome,
    matches_template,
    is_accepted,
)
from swingwatch.functions.text import parse_count, remove_commas
from swingwatch.operators.ordering import latest_per_key
from swingwatch.operators.partitioning import repartition_if_small
from swingwatch.sources.schemas import RESPONSES_TABLE
from swingwatch.sources.tables import Source, read_table

# Sort key that orders a URL's responses from oldest to latest.
FETCH_ORDER = ("fetched_at", "response_id")


@dataclass(frozen=True)
class SiteConfig:
    """URL and parsing settings for list pages and page-view lookups.

    Every URL under ``list_address`` is a list page. ``lookup_template`` gives the URL of a name's
    statistics page, where the first link whose href contains ``marker`` holds the view count. With
    ``strict_href``, a statistics page is rejected if any of its anchors has no href.
    """

    list_address: str = "https://lists.example.org/"
    lookup_template: str = "https://stats.example.org/{}"
    marker: str = html.VIEWS_MARKER
    strict_href: bool = True

    def is_list(self) -> Column:
        """Check whether ``url`` points to a list page."""
        return F.col("url").startswith(self.list_address)

    def is_lookup(self) -> Column:
        """Check whether ``url`` points to a statistics page."""
        return matches_template("url", self.lookup_template)

    def lookup_url(self) -> Column:
        """Build the statistics page URL for ``name``."""
        return entity_url("name", self.lookup_template)

    def looked_up_name(self) -> Column:
        """Extract the name from a statistics page ``url``."""
        return extract_entity_name("url", self.lookup_template)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add an ``outcome`` column and set the body to null unless the outcome is ``ok``."""
    body = F.when(is_accepted(), F.col("body"))
    return responses.withColumns({"outcome": fetch_outcome(), "body": body})


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest classified response per URL, even if only an earlier one succeeded."""
    return repartition_if_small(
        latest_per_key(classify_responses(responses), ["url"], FETCH_ORDER)
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id``."""
    return repartition_if_small(responses.dropDuplicates(["response_id"]))


def parse_view_counts(pages: DataFrame, sites: SiteConfig) -> DataFrame:
    """Replace the body of each classified response with its parsed view count.

    ``status`` is ``ok`` or the first failed check, ``hits`` is the count if available, and
    ``bad_text`` is the text that failed to parse, if any. Only the first page-view link is used.
    """
    anchors = F.col("links.anchors")
    link = html.first_link(html.links_containing(anchors, sites.marker))
    parsed = (
        pages.withColumn("links", html.extract_links("body"))
        .withColumn("link", link)
        .withColumn("text", remove_commas(html.element_text("links", F.col("link"))))
        .withColumn("count", parse_count("text"))
    )
    status = (
        F.when(F.col("outcome") != "ok", F.col("outcome"))
        .when(html.lacks_href(anchors) & sites.strict_href, "missing_href")
        .when(F.isnull("link"), "no_link")
        .when(F.isnull("count"), "parse_error")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status).select(
        *pages.drop("body").columns,
        "status",
        F.when(F.col("status") == "ok", F.col("count")).alias("hits"),
        F.when(F.col("status") == "parse_error", F.col("text")).alias("bad_text"),
    )


def join_view_counts(
    names: DataFrame, view_counts: DataFrame, sites: SiteConfig
) -> DataFrame:
    """Left join each ``name`` to its view count; unmatched names get status ``fetch_error``."""
    name_urls = names.withColumn("url", sites.lookup_url())
    return name_urls.join(view_counts, "url", "left").fillna({"status": "fetch_error"})


@dataclass(frozen=True)
class FetchLog:
    """Stored responses and the site configuration used to interpret them."""

    responses: DataFrame
    sites: SiteConfig

    @classmethod
    def open(cls, spark: SparkSession, source: Source, sites: SiteConfig) -> FetchLog:
        """Open the log. Raises ``SchemaError`` if a column is missing or has the wrong type."""
        return cls(read_table(spark, source, RESPONSES_TABLE), sites)

    def list_responses(self) -> DataFrame:
        """Return the latest response for each list page, accepted or not."""
        return get_latest_responses(self.responses.where(self.sites.is_list()))

    def list_pages(self) -> DataFrame:
        """Return the list pages whose latest response is accepted."""
        return self.list_responses().where(F.col("outcome") == "ok")

    def listings(self) -> DataFrame:
        """Return one row per ``list_url`` and ``name`` on the current list pages."""
        names = F.explode(html.extract_listed_names("body")).alias("name")
        return self.list_pages().select(F.col("url").alias("list_url"), names)

    def names(self) -> DataFrame:
        """Return each distinct ``name`` on the current list pages."""
        return self.listings().select("name").distinct()

    def readings(self) -> DataFrame:
        """Parse the view count from the latest response for each statistics page."""
        pages = get_latest_responses(self.responses.where(self.sites.is_lookup()))
        return parse_view_counts(pages, self.sites)

    def lookups(self) -> DataFrame:
        """Return each listed name with its view count and lookup status."""
        return join_view_counts(self.names(), self.readings(), self.sites)

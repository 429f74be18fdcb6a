"""Change detection between consecutive fetches of a page."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.functions.dates import HOUR, time_bucket_start
from swingwatch.functions.html import extract_listed_names
from swingwatch.functions.measures import SWING_THRESHOLD, relative_change
from swingwatch.functions.responses import is_accepted
from swingwatch.operators.alerts import filter_swings
from swingwatch.operators.ordering import with_previous_event
from swingwatch.plans.pages.fetch_log import (
    FETCH_ORDER,
    SiteConfig,
    deduplicate_responses,
    classify_responses,
    parse_view_counts,
)
from swingwatch.sources.schemas import RESPONSES_TABLE
from swingwatch.sources.tables import Source, read_table


def page_view_swings(
    spark: SparkSession,
    source: Source,
    *,
    sites: SiteConfig = SiteConfig(),
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Return view counts that differ sharply from the same page's previous valid count."""
    responses = read_table(spark, source, RESPONSES_TABLE).where(
        sites.is_lookup() & is_accepted()
    )
    view_counts = parse_view_counts(
        classify_responses(deduplicate_responses(responses)), sites
    ).where(F.col("hits") >= 0)
    changes = _with_previous_fetch(view_counts, ["hits"]).select(
        "response_id",
        sites.looked_up_name().alias("name"),
        "fetched_at",
        "hits",
        F.col("previous.hits").alias("hits_prev"),
        relative_change("hits", "previous.hits").alias("hits_change"),
    )
    return filter_swings(changes, "hits_change", threshold)


def list_membership_changes(
    spark: SparkSession, source: Source, *, sites: SiteConfig = SiteConfig()
) -> DataFrame:
    """Return names added to or removed from each list page since its previous accepted fetch."""
    responses = read_table(spark, source, RESPONSES_TABLE).where(
        sites.is_list() & is_accepted()
    )
    versions = deduplicate_responses(responses).withColumn(
        "names", extract_listed_names("body")
    )
    differences = F.create_map(
        F.lit("added"),
        F.array_except("names", "previous.names"),
        F.lit("removed"),
        F.array_except("previous.names", "names"),
    )
    return (
        _with_previous_fetch(versions, ["names"])
        .withColumnRenamed("url", "list_url")
        .select("list_url", *FETCH_ORDER, F.explode(differences).alias("kind", "names"))
        .selectExpr(
            "list_url", "response_id", "fetched_at", "explode(names) AS name", "kind"
        )
    )


def _with_previous_fetch(pages: DataFrame, columns: Sequence[str]) -> DataFrame:
    projected = pages.select("url", *FETCH_ORDER, *columns)
    return with_previous_event(
        projected, ["url"], FETCH_ORDER, columns, time_bucket_start("fetched_at", HOUR)
    )

"""Streaming popularity ranking and fetcher health metrics, computed from fetch responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.functions.dates import HOUR, time_bucket_start, utc_month
from swingwatch.functions.html import extract_listed_names
from swingwatch.functions.measures import ratio
from swingwatch.functions.responses import fetch_outcome, url_host
from swingwatch.operators.ordering import latest_per_key
from swingwatch.operators.periods import sum_by_keys
from swingwatch.plans.pages.fetch_log import (
    FETCH_ORDER,
    SiteConfig,
    get_latest_responses,
    parse_view_counts,
)
from swingwatch.plans.pages.ranking import DEFAULT_TOP_K, rank_top_names, score_lookups
from swingwatch.sources.feeds import Feed
from swingwatch.sources.schemas import RESPONSES_TABLE
from swingwatch.sources.shared import materialize, resolve_output_folder
from swingwatch.sources.stored import ProgressMarker, StoredTable
from swingwatch.sources.tables import Source

# Maps each count column in the health table to the fetch outcome it counts.
OUTCOMES = {
    "accepted": "ok",
    "fetch_errors": "fetch_error",
    "bad_responses": "bad_response",
}


def stream_popularity_ranking(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    feed: Feed = Feed(),
    sites: SiteConfig = SiteConfig(),
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Maintain the ``ranking`` of the most viewed names as list and statistics pages arrive.

    Pages are parsed on arrival. The state for each name is its latest view count and the number of
    lists containing it, and a batch updates only the names on its own pages. Lists and view counts
    may arrive in any order. A name leaves the ranking when no current list contains it.
    """
    path = resolve_output_folder(spark, output, "stream_popularity_ranking")
    list_pages = StoredTable(spark, f"{path}/lists", "month")
    name_stats = StoredTable(spark, f"{path}/names")
    ranking = StoredTable(spark, f"{path}/ranking")

    def process_batch(responses: DataFrame, mark: ProgressMarker) -> None:
        # Commit the name stats first, so a retried batch still sees the previous list pages.
        if not list_pages.has_reached(mark):
            pages = materialize(_parse_latest_pages(responses, sites))
            month = utc_month("fetched_at").alias("month")
            incoming = pages.where(sites.is_list()).select(
                "url", *FETCH_ORDER, "names", month
            )
            existing = list_pages.read() if list_pages.exists() else incoming.limit(0)
            name = sites.looked_up_name()
            hits_struct = F.struct(*FETCH_ORDER, "hits")
            view_counts = (
                pages.where(sites.is_lookup())
                .select(name, hits_struct)
                .toDF("name", "reading")
            )
            changes = _compute_listing_deltas(existing, incoming).unionByName(
                view_counts, allowMissingColumns=True
            )
            name_stats.merge(
                materialize(_aggregate_by_name(changes)),
                ["name"],
                _aggregate_by_name,
                mark,
            )
            list_pages.merge(incoming, ["url"], _get_latest_pages, mark)
        listed_names = (
            name_stats.read().where("lists > 0").select("name", "reading.hits")
        )
        ranking.replace(rank_top_names(score_lookups(listed_names), k), mark=mark)

    feed.follow(feed.read(spark, source, RESPONSES_TABLE, path), process_batch, path)
    return ranking.read()


def _parse_latest_pages(responses: DataFrame, sites: SiteConfig) -> DataFrame:
    """Parse each page's latest response into ``names`` (list pages) or ``hits`` (lookup pages)."""
    latest = get_latest_responses(
        responses.where(sites.is_list() | sites.is_lookup())
    ).withColumns(
        {
            "names": extract_listed_names(F.when(sites.is_list(), F.col("body"))),
            "body": F.when(sites.is_lookup(), F.col("body")),
        }
    )
    return parse_view_counts(latest, sites).select("url", *FETCH_ORDER, "names", "hits")


def _compute_listing_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``lists`` deltas for the incoming pages: -1 per previous ``name``, +1 per current one."""
    previous = existing.join(incoming, "url", "left_semi")
    current = _get_latest_pages(previous.unionByName(incoming))
    retractions = previous.selectExpr("explode(names) AS name", "-1 AS lists")
    return retractions.union(current.selectExpr("explode(names)", "1"))


def _get_latest_pages(pages: DataFrame) -> DataFrame:
    return latest_per_key(pages, ["url"], FETCH_ORDER)


def _aggregate_by_name(changes: DataFrame) -> DataFrame:
    aggregations = F.sum("lists").alias("lists"), F.max("reading").alias("reading")
    return changes.groupBy("name").agg(*aggregations)


def stream_fetch_health(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    feed: Feed = Feed(),
) -> DataFrame:
    """Maintain the ``health`` table of fetch and failure counts per host and hour.

    A deduplication table records the batch in which each response first appeared. A batch adds only
    its new responses to the hourly counts, so each is counted once, even if the batch is retried.
    """
    keys = ["month", "host", "hour_start"]
    count_columns = ["fetches", *OUTCOMES]
    path = resolve_output_folder(spark, output, "stream_fetch_health")
    seen_responses = StoredTable(spark, f"{path}/seen", "month")
    health = StoredTable(spark, f"{path}/health", "month")

    def aggregate_health(df: DataFrame) -> DataFrame:
        failure_rate = ratio(F.col("fetches") - F.col("accepted"), "fetches")
        return sum_by_keys(df, keys, count_columns).withColumn(
            "failure_rate", failure_rate
        )

    def process_batch(responses: DataFrame, mark: ProgressMarker) -> None:
        batch_id = f"{mark.name} {mark.position}"
        outcomes = responses.select(
            "response_id",
            utc_month("fetched_at").alias("month"),
            url_host("url").alias("host"),
            time_bucket_start("fetched_at", HOUR).alias("hour_start"),
            F.lit(1).alias("fetches"),
            *(
                (fetch_outcome() == outcome).cast("int").alias(name)
                for name, outcome in OUTCOMES.items()
            ),
            F.lit(batch_id).alias("batch"),
        )
        seen_responses.append_new(outcomes, ["response_id"], mark)
        new_responses = seen_responses.read_last_write().where(
            F.col("batch") == batch_id
        )
        health.merge(aggregate_health(new_responses), keys, aggregate_health, mark)

    feed.follow(feed.read(spark, source, RESPONSES_TABLE, path), process_batch, path)
    return health.read().drop("month")

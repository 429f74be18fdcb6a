"""Refresh the response log: build the refetch queue and fetch pages."""

import math
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swingwatch.functions.dates import HOUR, time_bucket_start, utc_midnight
from swingwatch.functions.html import extract_listed_names
from swingwatch.functions.responses import (
    MAX_REDIRECTS,
    entity_url,
    url_encode,
    is_accepted,
    is_redirect,
)
from swingwatch.operators.graphs import resolve_chains
from swingwatch.operators.ordering import latest_per_key, with_row_number
from swingwatch.plans.pages.fetch_log import (
    FETCH_ORDER,
    FetchLog,
    SiteConfig,
    get_latest_responses,
)
from swingwatch.sources.http import (
    FIRST_SERVER_ERROR,
    IDS_PER_REQUEST,
    TOO_MANY_REQUESTS,
    HttpFetcher,
)
from swingwatch.sources.schemas import RESPONSES_TABLE, SCHEMAS, create_empty_df
from swingwatch.sources.shared import materialize, resolve_output_folder
from swingwatch.sources.stored import ProgressMarker, StoredTable, publish
from swingwatch.sources.tables import Source, read_table

# Default run date for library calls. The CLI passes today's date.
DEFAULT_FETCH_DATE = date(2024, 7, 1)


def refetch_queue(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    sites: SiteConfig = SiteConfig(),
    run_date: date = DEFAULT_FETCH_DATE,
    max_age_days: int = 60,
) -> DataFrame:
    """Write the queue of list and statistics pages to fetch on the run date.

    ``reason`` is ``never`` (not yet fetched), ``retry`` (transient failure) or ``stale``.
    ``failures`` counts the responses since the last accepted one, for use in backoff.
    """
    log = FetchLog.open(spark, source, sites)
    lookup_urls = log.names().select(
        sites.lookup_url().alias("url"), F.lit(True).alias("is_listed")
    )
    reason = _fetch_reason(run_date, max_age_days)
    queue = (
        _build_fetch_states(log)
        .join(lookup_urls, "url", "full")
        .where((F.col("is_listed") | sites.is_list()) & reason.isNotNull())
        .select(
            "url",
            reason.alias("reason"),
            F.col("latest.fetched_at").alias("last_fetched"),
            F.coalesce("failures", F.lit(0)).alias("failures"),
        )
    )
    return publish(queue, resolve_output_folder(spark, output, "refetch_queue"))


def _fetch_reason(run_date: date, max_age_days: int) -> Column:
    freshness_cutoff = utc_midnight(run_date - timedelta(max_age_days))
    return (
        F.when(F.isnull("latest"), "never")
        .when(F.col("latest.is_transient"), "retry")
        .when(F.col("latest.fetched_at") < freshness_cutoff, "stale")
    )


def _build_fetch_states(log: FetchLog) -> DataFrame:
    """Return each URL's ``latest`` attempt and its ``failures`` since the last accepted one.

    Attempts are pre-aggregated by hour to avoid skew on heavily fetched URLs.
    """
    status = F.col("status_code")
    is_retryable_status = (status == TOO_MANY_REQUESTS) | (status >= FIRST_SERVER_ERROR)
    is_transient = F.isnotnull("error") | is_retryable_status
    attempts = log.responses.where(log.sites.is_list() | log.sites.is_lookup()).select(
        "url",
        time_bucket_start("fetched_at", HOUR).alias("hour"),
        F.struct(*FETCH_ORDER, is_transient.alias("is_transient")).alias("latest"),
        is_accepted().alias("has_success"),
        (~is_accepted()).cast("bigint").alias("failures"),
    )

    def aggregate_states(states: DataFrame, keys: Sequence[str]) -> DataFrame:
        last_success = F.max(F.when(F.col("has_success"), F.col("latest")))
        is_before_success = F.col("latest") < last_success.over(
            Window.partitionBy(*keys)
        )
        return (
            states.withColumn(
                "failures", F.when(is_before_success, 0).otherwise(F.col("failures"))
            )
            .groupBy(*keys)
            .agg(
                F.max("latest").alias("latest"),
                F.bool_or("has_success").alias("has_success"),
                F.sum("failures").alias("failures"),
            )
        )

    return aggregate_states(
        aggregate_states(attempts.distinct(), ["url", "hour"]), ["url"]
    )


def fetch_pages(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    sites: SiteConfig = SiteConfig(),
    run_date: date = DEFAULT_FETCH_DATE,
    new_lists: Sequence[str] = (),
    max_age_days: int | None = None,
    requests_per_batch: int = 100_000,
    fetcher: Callable[[DataFrame], DataFrame] = HttpFetcher(),
) -> DataFrame:
    """Refetch the list pages, then fetch the statistics page for every name on them.

    The list pages are ``new_lists`` plus those in the source log, if it exists. Redirected list
    pages are read at their target URL, on any site. With ``max_age_days``, only the pages that
    ``refetch_queue`` would select are requested.

    Every outcome is appended, with a higher id than any existing one, to the ``responses`` log in
    the output folder, which is usually the source itself. Outcomes are written in batches, and a
    rerun with the same run date requests only what is still missing. Returns the run's responses.
    """
    log = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output, 'fetch_pages')}/{RESPONSES_TABLE}",
    )
    empty_df = create_empty_df(spark, SCHEMAS[RESPONSES_TABLE])
    try:
        existing = read_table(spark, source, RESPONSES_TABLE)
    except FileNotFoundError:
        if not new_lists:
            raise
        existing = empty_df
    reusable = empty_df if max_age_days is None else existing
    is_fresh = _fetch_reason(run_date, max_age_days or 0).isNull()
    fresh_pages = _build_fetch_states(FetchLog(reusable, sites)).where(is_fresh)

    def get_max_response_id() -> int:
        all_responses = existing.union(log.read()) if log.exists() else existing
        return all_responses.agg(F.max("response_id")).first()[0] or 0

    def read_run_responses() -> DataFrame:
        return log.read().where(F.col("response_id") > log.position(marker_key))

    def fetch_missing(pages: DataFrame) -> None:
        candidates = (
            pages.toDF("url", "address")
            .distinct()
            .join(fresh_pages, "url", "left_anti")
        )
        missing = materialize(candidates.join(read_run_responses(), "url", "left_anti"))
        response_id = (get_max_response_id() + F.col("place") * IDS_PER_REQUEST).alias(
            "response_id"
        )
        batch_id = F.floor((F.col("place") - 1) / requests_per_batch).alias("batch")
        requests = with_row_number(missing, ["url"]).select(
            response_id, "url", "address", batch_id
        )
        requests = materialize(requests, partition_by="batch")
        for batch in range(math.ceil(missing.count() / requests_per_batch)):
            log.append(fetcher(requests.where(F.col("batch") == batch).drop("batch")))

    marker_key = f"last id before {run_date}"
    if log.position(marker_key) is None:
        log.append(empty_df, ProgressMarker(marker_key, get_max_response_id()))
    new_list_urls = spark.range(1).select(
        F.explode(F.lit(list(new_lists)).cast("array<string>"))
    )
    fetch_missing(
        existing.where(sites.is_list())
        .select("url")
        .union(new_list_urls)
        .selectExpr("url", "url")
    )
    names = _extract_names_with_redirects(reusable.union(read_run_responses()), sites)
    fetch_missing(
        names.select(
            sites.lookup_url(), entity_url(url_encode("name"), sites.lookup_template)
        )
    )
    return read_run_responses()


def _extract_names_with_redirects(responses: DataFrame, sites: SiteConfig) -> DataFrame:
    """Return each distinct ``name`` on the current list pages or their redirect targets."""
    target = F.when(is_redirect(), F.col("redirect_url")).alias("target")
    latest = latest_per_key(
        responses.select("url", *FETCH_ORDER, target), ["url"], FETCH_ORDER
    )
    redirects = materialize(latest.select("url", "target").dropna())
    list_responses = responses.where(sites.is_list())
    if not redirects.where(sites.is_list()).isEmpty():
        resolved = resolve_chains(redirects.toDF("source", "target"), MAX_REDIRECTS)
        final_urls = (
            resolved.withColumnRenamed("source", "url")
            .where(sites.is_list())
            .select("target")
        )
        list_responses = list_responses.unionByName(
            responses.join(final_urls.toDF("url"), "url", "left_semi")
        )
    return (
        get_latest_responses(list_responses)
        .select(F.explode(extract_listed_names("body")).alias("name"))
        .distinct()
    )

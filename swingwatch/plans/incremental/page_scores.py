"""The latest status and last successfully fetched view count of every statistics page."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.functions.dates import utc_month
from swingwatch.operators.ordering import latest_per_key
from swingwatch.plans.pages.fetch_log import (
    FETCH_ORDER,
    SiteConfig,
    deduplicate_responses,
    classify_responses,
    parse_view_counts,
)
from swingwatch.sources.deliveries import get_pending_deliveries
from swingwatch.sources.schemas import RESPONSES_TABLE
from swingwatch.sources.shared import resolve_output_folder
from swingwatch.sources.stored import ProgressMarker, StoredTable
from swingwatch.sources.tables import Source


def upsert_page_scores(
    table: StoredTable,
    responses_df: DataFrame,
    sites: SiteConfig,
    marker: ProgressMarker,
) -> None:
    """Upsert statistics responses into the table. An older fetch never overwrites a newer one."""

    def get_latest_scores(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["url"], FETCH_ORDER, last_good=F.max("last_good"))

    scores_df = parse_view_counts(
        deduplicate_responses(classify_responses(responses_df)), sites
    ).select(
        "url",
        utc_month("fetched_at").alias("fetch_month"),
        *FETCH_ORDER,
        "status",
        "hits",
        F.when(F.col("status") == "ok", F.struct(*FETCH_ORDER, "hits")).alias(
            "last_good"
        ),
    )
    table.merge(get_latest_scores(scores_df), ["url"], get_latest_scores, marker)


def page_score_upsert(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    sites: SiteConfig = SiteConfig(),
    batches: int = 3,
) -> DataFrame:
    """Upsert new responses into the page scores table, batched by response ID range.

    Any response in a new file counts as new, regardless of its ID. Each page is parsed once, in its
    own batch. A failed fetch does not overwrite the last successful view count.
    """
    table = StoredTable(
        spark, resolve_output_folder(spark, output, "page_score_upsert"), "fetch_month"
    )
    response_id = F.col("response_id")
    for delivery in get_pending_deliveries(spark, source, RESPONSES_TABLE, table):
        pending_df = delivery.rows.where(sites.is_lookup())
        watermark = delivery.reached(table)
        if watermark is not None:
            pending_df = pending_df.where(response_id > watermark)
        min_id, max_id = (
            pending_df.agg(F.min(response_id), F.max(response_id)).fillna(0).first()
        )
        boundaries = {
            min_id - 1 + (max_id - min_id + 1) * n // batches
            for n in range(batches + 1)
        }
        for previous_end, end in pairwise(sorted(boundaries)):
            marker = delivery.mark(end if end < max_id else None)
            upsert_page_scores(
                table,
                pending_df.where(response_id.between(previous_end + 1, end)),
                sites,
                marker,
            )
    return table.read().selectExpr(
        "url",
        "response_id",
        "status",
        "hits",
        "last_good.hits AS last_good_hits",
        "last_good.fetched_at AS last_good_at",
    )

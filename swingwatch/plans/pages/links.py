"""Link graph of the stored pages. URLs are matched exactly, without being resolved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.functions.html import extract_links
from swingwatch.operators.graphs import multi_source_bfs, page_rank
from swingwatch.operators.joins import lookup_join
from swingwatch.plans.pages.fetch_log import FetchLog, SiteConfig, get_latest_responses
from swingwatch.sources.schemas import RESPONSES_TABLE
from swingwatch.sources.shared import materialize
from swingwatch.sources.tables import Source, read_table


def list_crawl_depth(
    spark: SparkSession,
    source: Source,
    *,
    sites: SiteConfig = SiteConfig(),
    start_page: str = "index.html",
) -> DataFrame:
    """Return each list page's link depth from the nearest start page, or null if unreachable."""
    list_pages = FetchLog.open(spark, source, sites).list_pages()
    pages = _with_hrefs(list_pages.withColumn("node", F.col("url")))
    start_nodes = pages.where(F.col("url").endswith(f"/{start_page}"))
    depths = multi_source_bfs(start_nodes, _build_edges(pages))
    return pages.join(depths, "node", "left").selectExpr(
        "url", "depth", "start AS start_url"
    )


def link_popularity(
    spark: SparkSession,
    source: Source,
    *,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compute each current page's PageRank, a popularity measure that needs no view counts.

    Each score has a relative error of at most ``tolerance``. Duplicate links count once.
    """
    latest = get_latest_responses(read_table(spark, source, RESPONSES_TABLE)).where(
        F.col("outcome") == "ok"
    )
    pages = _with_hrefs(latest.withColumn("node", F.monotonically_increasing_id()))
    ranked = page_rank(pages, _build_edges(pages), damping, tolerance)
    return pages.join(ranked, "node").select("url", "in_links", "out_links", "score")


def _with_hrefs(pages: DataFrame) -> DataFrame:
    hrefs = F.array_distinct(extract_links("body")["anchors"]["href"])
    return materialize(pages.select("node", "url", hrefs.alias("hrefs")))


def _build_edges(pages: DataFrame) -> DataFrame:
    links = pages.selectExpr("node AS source", "explode(hrefs) AS url")
    targets = pages.selectExpr("url", "node AS target")
    edges = lookup_join(links, targets, "url", spread_by=["source"]).drop("url")
    return edges.where(F.col("source") != F.col("target"))

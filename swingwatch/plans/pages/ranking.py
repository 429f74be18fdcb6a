"""Page-view counts and popularity rankings for the listed names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swingwatch.functions import ColumnOrName
from swingwatch.operators.joins import lookup_join
from swingwatch.operators.ordering import top_k, top_k_per_group, with_row_number
from swingwatch.plans.pages.fetch_log import FetchLog, SiteConfig
from swingwatch.sources.shared import materialize, resolve_output_folder
from swingwatch.sources.stored import publish
from swingwatch.sources.tables import Source
from swingwatch.sources.versions import new_version

# Sentinel score for a failed lookup. The name stays in the ranking and counts as a miss.
MISSING_SCORE = -1
DEFAULT_TOP_K = 5


class NoListPageError(RuntimeError):
    """Raised when there is nothing to rank because no list page's latest response is accepted."""


def fill_missing(hits: ColumnOrName = "hits") -> Column:
    """Replace null view counts with ``MISSING_SCORE``."""
    return F.coalesce(hits, F.lit(MISSING_SCORE))


def count_missing() -> Column:
    """Count scores equal to ``MISSING_SCORE``, including pages that actually report that value."""
    return F.count_if(F.col("hits") == MISSING_SCORE)


def popularity_order() -> list[Column]:
    """Return the ranking sort order: views descending, with ties broken by name descending."""
    return [F.desc("hits"), F.desc("name")]


def score_lookups(lookups: DataFrame) -> DataFrame:
    """Return ``name`` and ``hits`` for each lookup, using ``MISSING_SCORE`` for failed ones."""
    return lookups.select("name", fill_missing().alias("hits"))


def rank_top_names(scored: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` most viewed names with their ``place`` and the overall ``misses`` count."""
    misses = scored.agg(count_missing()).scalar().alias("misses")
    return top_k(scored, popularity_order(), k).select("place", "name", "hits", misses)


def format_ranking_line() -> Column:
    """Format a ranking row as a line of text."""
    return F.concat(
        "name", F.lit(" with "), F.col("hits").cast("string"), F.lit(" pageviews")
    )


def build_report_lines(ranking: DataFrame) -> DataFrame:
    """Build report lines numbered by ``line_no``: one per ranked name, then a miss count footer."""
    misses = F.coalesce(F.max("misses"), F.lit(0))
    footer = ranking.agg(
        (F.count("*") + 1).cast("int"),
        F.format_string("No page views were found for %d of the listed names.", misses),
    )
    lines = ranking.select(
        F.col("place").alias("line_no"), format_ranking_line().alias("line")
    )
    return lines.union(footer)


def filter_failed_lookups(lookups: DataFrame) -> DataFrame:
    """Return the lookups that produced no view count, with their error details."""
    return lookups.where(F.col("status") != "ok").select(
        "url", "name", "status", "response_id", "status_code", "error", "bad_text"
    )


def entity_hits(
    spark: SparkSession, source: Source, *, sites: SiteConfig = SiteConfig()
) -> DataFrame:
    """Return page views for every listed name, keeping failed lookups with their status."""
    return (
        FetchLog.open(spark, source, sites)
        .lookups()
        .select("name", "url", "status", "hits")
    )


def popularity_ranking(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    sites: SiteConfig = SiteConfig(),
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Report the most viewed listed names and the number of names with no view count.

    Writes two outputs that replace the previous run's together: a text ``report`` and an
    ``errors`` table with one row per failed lookup. Raises ``NoListPageError`` if no list page
    is usable.
    """
    log = FetchLog.open(spark, source, sites)
    lookups = materialize(log.lookups())
    ranking = materialize(rank_top_names(score_lookups(lookups), k))
    if ranking.isEmpty() and log.list_pages().isEmpty():
        raise NoListPageError(
            f"no list page under {sites.list_address} has an accepted response"
        )
    report = (
        build_report_lines(ranking)
        .coalesce(1)
        .sortWithinPartitions("line_no")
        .select("line")
    )
    with new_version(
        spark, resolve_output_folder(spark, output, "popularity_ranking")
    ) as folder:
        publish(filter_failed_lookups(lookups), f"{folder}/errors")
        publish(report, f"{folder}/report", file_format="text")
    return ranking.select(
        "place", "name", "hits", format_ranking_line().alias("line"), "misses"
    )


def lookup_errors(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    sites: SiteConfig = SiteConfig(),
) -> DataFrame:
    """Write all errors that affect a ranking: unusable list pages and failed lookups."""
    log = FetchLog.open(spark, source, sites)
    name_errors = filter_failed_lookups(log.lookups()).select(
        F.lit("lookup").alias("stage"), "*"
    )
    rejected_lists = log.list_responses().where(F.col("outcome") != "ok")
    list_errors = rejected_lists.selectExpr(
        "'list' AS stage",
        "url",
        "outcome AS status",
        "response_id",
        "status_code",
        "error",
    )
    errors = name_errors.unionByName(list_errors, allowMissingColumns=True)
    return publish(errors, resolve_output_folder(spark, output, "lookup_errors"))


def full_ranking(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    sites: SiteConfig = SiteConfig(),
) -> DataFrame:
    """Write all listed names in rank order, including those whose lookup failed."""
    # Materialize first: sorting samples its input, which would parse the pages a second time.
    scored = materialize(score_lookups(FetchLog.open(spark, source, sites).lookups()))
    ranked = with_row_number(scored, popularity_order(), keep_order=True)
    ranking = ranked.withColumn("missing", F.col("hits") == MISSING_SCORE)
    return publish(ranking, resolve_output_folder(spark, output, "full_ranking"))


def top_names_per_list(
    spark: SparkSession,
    source: Source,
    *,
    sites: SiteConfig = SiteConfig(),
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` most viewed names per list page, with the page's name and miss counts."""
    log = FetchLog.open(spark, source, sites)
    listings = materialize(log.listings()).withColumn("url", sites.lookup_url())
    view_counts = log.readings().select("url", "hits")
    lookups = lookup_join(listings, view_counts, "url", "left", spread_by=["list_url"])
    scored = materialize(
        lookups.select("list_url", "name", fill_missing().alias("hits"))
    )
    list_stats = scored.groupBy("list_url").agg(
        F.count("*").alias("name_count"), count_missing().alias("misses")
    )
    top_names = top_k_per_group(scored, ["list_url"], popularity_order(), k)
    return top_names.select("list_url", "place", "name", "hits").join(
        list_stats, "list_url"
    )

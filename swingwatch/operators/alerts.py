"""Flag large relative changes and route the flags to report sections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swingwatch.functions.measures import SWING_THRESHOLD, is_swing
from swingwatch.functions.products import SEGMENTS, CategoryMapping, segment
from swingwatch.sources.stored import StoredTable

# The report section that contains every flag.
ALL_FLAGS_SECTION = "all"


def filter_swings(
    df: DataFrame,
    change_col: str = "charges_change",
    threshold: float = SWING_THRESHOLD,
) -> DataFrame:
    """Return the rows whose relative change reaches the threshold in either direction."""
    return df.where(is_swing(change_col, threshold))


def assign_segment(df: DataFrame, segments: CategoryMapping = SEGMENTS) -> DataFrame:
    """Add the ``segment`` of each row's product."""
    return df.withColumn("segment", segment("product", segments))


def with_sections(flags: DataFrame, segments: CategoryMapping = SEGMENTS) -> DataFrame:
    """Explode each flag into the all-flags ``section`` and its segment's section, if it has one."""
    sections = F.array_compact(
        F.array(F.lit(ALL_FLAGS_SECTION), segment("product", segments))
    )
    return flags.select(F.explode(sections).alias("section"), "*")


def write_sections(
    flags: DataFrame,
    path: str,
    order_by: Sequence[str],
    segments: CategoryMapping = SEGMENTS,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the report at ``path`` with one sorted partition per section and read it back."""
    report = StoredTable(
        flags.sparkSession, path, "section", file_format, rebalance=False
    )
    # Explode into sections after repartitioning, so each flag is shuffled only once.
    sections = with_sections(flags.repartitionByRange(*order_by), segments)
    report.replace(sections.sortWithinPartitions("section", *order_by))
    return report.read()


def reconcile_flag_counts(
    flags: DataFrame, segments: CategoryMapping = SEGMENTS
) -> DataFrame:
    """Return one row with the total, per-segment and unrouted flag counts."""
    counts = assign_segment(flags, segments).agg(
        F.count("*").alias("flags"),
        *(
            F.count_if(F.col("segment") == name).alias(name.lower())
            for name in segments
        ),
        F.count_if(F.isnull("segment")).alias("unrouted"),
    )
    return counts.withColumn("balanced", F.col("unrouted") == 0)

"""URL filtering by block and allow lists, as they stood when each page was fetched.

A list is a log of dated entries with the columns ``list_name``, ``pattern``, ``action`` and
``dated_at``. A pattern is a domain, perhaps with a path, and covers all that lies below either.
An entry that says ``block`` or ``allow`` holds until the same list says something else about the
same pattern, such as ``remove``. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swingwatch.functions import ColumnOrName
from swingwatch.llm.findings import join_findings
from swingwatch.operators.joins import lookup_join
from swingwatch.sources.shared import materialize

# From weakest to strongest: of several entries at one instant, the strongest counts.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and login, the host, an optional port, and the path.
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*+\]|[^/?#:\s]*+)(?::[0-9]*+)?([^?#]*+)"
)


def host_labels(url: ColumnOrName) -> Column:
    """The lower-cased labels of an address's host."""
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
    )


def path_segments(url: ColumnOrName) -> Column:
    """The non-empty segments of an address's path, without query and fragment."""
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url, _URL_PATTERN, 2)), "/"), ""
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Each ``list_name``, ``rule`` and ``action``, from ``valid_from`` to before ``valid_until``.

    The end is null while the rule stands. Restating a rule starts no new interval, so daily copies
    of a list cost no more than its changes. Entries without a host, a date or a known action are
    ignored, and null is a list name like any other.
    """
    rule = _format_rule(host_labels("pattern"), path_segments("pattern"))
    strength = F.array_position(F.lit(list(ACTIONS)), F.lower("action")).cast("int")
    dated = F.col("dated_at").cast("timestamp")
    history = Window.partitionBy("list_name", "rule").orderBy("valid_from")
    return (
        entries.where(
            (F.size(host_labels("pattern")) > 0) & (strength > 0) & dated.isNotNull()
        )
        .groupBy("list_name", rule.alias("rule"), dated.alias("valid_from"))
        .agg(F.element_at(F.lit(list(ACTIONS)), F.max(strength)).alias("action"))
        .withColumn("former", F.lag("action", default="remove").over(history))
        .where("action != former")
        .withColumn("valid_until", F.lead("valid_from").over(history))
        .where("action != 'remove'")
        .select("list_name", "rule", "action", "valid_from", "valid_until")
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``kept`` to every row of ``url`` and ``fetched_at``, and the rule that decided it.

    Of the rules valid at the time of the fetch, the one with the longest host decides, then the
    one with the longest path, then a block, then the last list by name. It is given as
    ``list_name``, ``rule``, ``action`` and ``valid_from``. A capture without a rule is kept, as is
    one without an address or a time. Repeated rows stay. Columns of these names are replaced.
    """
    intervals = materialize(build_validity_intervals(entries))
    longest = (F.max(F.size(parts("rule"))) for parts in (host_labels, path_segments))
    most_labels, most_segments = intervals.agg(*longest).first()
    key = F.struct("url", F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    covering = _generate_candidate_rules(
        captures.select(key.alias("key")), most_labels, most_segments
    )
    shown = ["list_name", "rule", "action", "valid_from"]
    precedence = F.struct("labels", "segments", F.col("action") == "block", *shown)
    decided = (
        _join_as_of(covering, intervals)
        .groupBy("key")
        .agg(F.max(precedence).alias("best"))
        .select("key", *(F.col("best")[name].alias(name) for name in shown))
    )
    judged = join_findings(captures, key, decided, salted=True)
    return judged.withColumn("kept", ~F.col("action").eqNullSafe("block"))


def _join_as_of(covering: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each capture's ``rule`` with its intervals that hold the time of the fetch.

    A rule's history is cut into as many equal eras as it has intervals, and a capture meets only
    those of its own era. So a busy host's rule may have changed any number of times.
    """
    start = F.unix_micros("valid_from")
    end = F.unix_micros("valid_until")
    fetched = F.unix_micros("key.fetched_at")

    def era(instant: Column) -> Column:
        """An instant that is null, or later than the rule's last start, is in its last era."""
        return F.least(
            F.floor((instant - F.col("first")) / F.col("era_length")), "last_era"
        )

    histories = intervals.groupBy("rule").agg(
        F.min(start).alias("first"),
        ((F.max(start) - F.min(start) + 1) / F.count("*")).alias("era_length"),
        (F.count("*") - 1).alias("last_era"),
    )
    rule_era = F.struct("rule", "era").alias("rule_era")
    by_era = intervals.join(histories, "rule").withColumn(
        "era", F.explode(F.sequence(era(start), era(end)))
    )
    by_era = materialize(by_era.select(rule_era, *intervals.columns))
    listed = lookup_join(covering, histories, "rule", spread_by=["key"])
    listed = listed.where(fetched >= F.col("first")).withColumn("era", era(fetched))
    listed = materialize(listed.select(rule_era, *covering.drop("rule").columns))
    met = lookup_join(listed, by_era, "rule_era", spread_by=["key"])
    return met.where((fetched >= start) & F.coalesce(fetched < end, F.lit(True)))


def _generate_candidate_rules(
    keys: DataFrame, labels: int | None, segments: int | None
) -> DataFrame:
    """Every rule that would cover each capture, up to the longest that any list holds."""

    def counts(least: int, parts: str, most: int | None) -> Column:
        return F.explode(
            F.sequence(F.lit(least), F.least(F.size(parts), F.lit(most or least)))
        )

    host = host_labels("key.url").alias("host")
    path = path_segments("key.url").alias("path")
    domain = F.slice("host", -F.col("labels"), F.col("labels"))
    rule = _format_rule(domain, F.slice("path", 1, F.col("segments")))
    return (
        keys.select("key", host, path)
        .where(F.size("host") > 0)
        .withColumn("labels", counts(1, "host", labels))
        .withColumn("segments", counts(0, "path", segments))
        .select("key", "labels", "segments", rule.alias("rule"))
    )


def _format_rule(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)

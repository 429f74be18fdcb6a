"""Tests for point-in-time URL blocklists and allowlists. All hosts are synthetic."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from swingwatch.llm.url_lists import apply_url_rules, build_validity_intervals
from tests.support.compare import assert_same_rows, rows
from tests.support.tables import parse_utc


def day(offset):
    return None if offset is None else parse_utc("2024-01-01") + timedelta(offset)


def make_entries_df(spark, entries):
    schema = "list_name string, pattern string, action string, dated_at timestamp"
    return spark.createDataFrame(
        [(*entry, day(day_offset)) for *entry, day_offset in entries], schema
    )


def make_captures_df(spark, captures):
    records = [
        (capture_id, url, day(day_offset))
        for capture_id, (url, day_offset) in enumerate(captures)
    ]
    return spark.createDataFrame(records, "id int, url string, fetched_at timestamp")


def kept(spark, captures, entries) -> list[bool]:
    result_df = apply_url_rules(
        make_captures_df(spark, captures), make_entries_df(spark, entries)
    )
    return [is_kept for _, is_kept in sorted(rows(result_df, "id", "kept"))]


def test_builds_validity_intervals_from_entries(spark):
    history = [
        ("remove", 0),
        ("block", 1),
        ("BLOCK", 2),
        ("remove", 3),
        ("allow", 5),
        ("block", 5),
    ]
    entries = [(None, "Bad.example.", *entry) for entry in history * 2]
    invalid_entries = [
        ("x", None, "block", 1),
        ("x", "a", "ban", 1),
        ("x", "b", "block", None),
    ]
    block_rule = (None, "bad.example", "block")
    intervals_df = build_validity_intervals(
        make_entries_df(spark, entries + invalid_entries)
    )
    assert_same_rows(
        intervals_df, [(*block_rule, day(1), day(3)), (*block_rule, day(5), None)]
    )


def test_rule_matches_whole_domain_labels_and_path_segments_within_validity_interval(
    spark,
):
    entries = [("a", "bad.example", "block", 1), ("a", "bad.example", "remove", 3)]
    entries += [("b", "bad.example/ok", "allow", 0), ("b", "[::1]", "block", 0)]
    expected = {
        ("http://bad.example/", 0.999): True,
        ("http://bad.example/", 1): False,
        ("http://bad.example/", 3): True,
        (" HTTPS://good.example@WWW.Bad.Example.:8080?/ok", 2): False,
        ("//notbad.example/bad.example", 2): True,
        ("bad.example//ok/page#x", 2): True,
        ("bad.example/okay", 2): False,
        ("http://[::1]:80/", 2): False,
        ("http://" + "a." * 100_000 + "bad.example" + "/b" * 100_000, 2): False,
        ("http://bad.example/", None): True,
        ("", 2): True,
        (None, 2): True,
    }
    assert kept(spark, expected, entries) == list(expected.values())


def test_results_match_replay_of_list_history(spark):
    rng = random.Random(5)
    precedence = ["remove", "allow", "block"].index
    host_paths = [
        (host, path)
        for host in ("x", "a.x", "b.a.x", "c.x")
        for path in ("", "/p", "/p/q")
    ]
    actions = ["block", "allow", "remove", "remove"]
    entries = [
        (rng.choice("12"), host_path, rng.choice(actions), rng.randrange(20))
        for host_path in host_paths * 4
    ]
    sorted_entries = sorted(entries, key=lambda entry: (entry[3], precedence(entry[2])))
    captures = [
        (host_path, day_offset) for host_path in host_paths for day_offset in range(21)
    ]

    def is_kept(host, path, day_offset):
        history = [entry for entry in sorted_entries if entry[3] <= day_offset]
        latest_actions = {
            (name, *host_path): action for name, host_path, action, _ in history
        }
        matching_rules = [
            (len(domain), len(prefix), action)
            for (_, domain, prefix), action in latest_actions.items()
            if action != "remove" and host.endswith(domain) and path.startswith(prefix)
        ]
        return not matching_rules or max(matching_rules)[2] == "allow"

    actual = kept(
        spark,
        [("".join(host_path), day_offset) for host_path, day_offset in captures],
        [(name, "".join(host_path), *rest) for name, host_path, *rest in entries],
    )
    assert actual == [
        is_kept(*host_path, day_offset) for host_path, day_offset in captures
    ]


def test_handles_empty_tables_duplicate_rows_and_column_name_collisions(spark):
    entries = [("a", "x", "block", 0)]
    assert kept(spark, [], entries) == [] and kept(spark, [("x", 1)], []) == [True]
    extra_columns = dict.fromkeys(
        ["key", "salt", "host", "rule", "kept"], F.lit("extra")
    )
    duplicates_df = (
        make_captures_df(spark, [("x", 1)] * 2).drop("id").withColumns(extra_columns)
    )
    result_df = apply_url_rules(
        duplicates_df, make_entries_df(spark, entries).withColumns(extra_columns)
    )
    assert (
        rows(result_df, *extra_columns) == [("extra", "extra", "extra", "x", False)] * 2
    )


def test_handles_skewed_host_with_frequent_rule_changes(spark):
    entries_df = spark.range(100_000).selectExpr(
        "'a' AS list_name",
        "'x' AS pattern",
        "if(id % 2 = 0, 'block', 'remove') AS action",
        "timestamp_seconds(3 * id) AS dated_at",
    )
    captures_df = spark.range(300_000).selectExpr(
        "id", "'x' url", "timestamp_seconds(id) fetched_at"
    )
    correct_df = apply_url_rules(captures_df, entries_df).where("kept = (id % 6 >= 3)")
    assert correct_df.count() == 300_000

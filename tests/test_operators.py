import random
from datetime import date
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from swingwatch.operators.graphs import resolve_chains, multi_source_bfs, page_rank
from swingwatch.operators.joins import Dimension, star_join
from swingwatch.operators.matching import match_within_one_edit
from swingwatch.operators.ordering import top_k, with_row_number, with_previous_event
from swingwatch.operators.periods import fill_gaps, weekly_totals
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    executed_plans,
    settings,
)
from tests.support.plain_pages import is_one_edit_apart

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_key_only_dimension_still_filters_and_fans_out_facts(spark):
    facts_df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "key int")
    dimension = Dimension(spark.createDataFrame([(1,), (2,), (2,)], "key int"), "key")
    assert_same_rows(star_join(facts_df, [dimension]), [(1,), (2,), (2,)])
    assert_same_rows(star_join(facts_df, [dimension], semi=True), [(1,), (2,)])


def test_weekly_totals_drop_null_weeks_and_treat_null_values_as_zero(spark):
    daily_df = spark.createDataFrame(
        [(1, 5), (1, 7), (2, None), (None, 9)], "week_id int, claims int"
    )
    assert_same_rows(weekly_totals(daily_df, ["claims"]), [(1, 12), (2, 0)])


def test_fills_leading_interior_and_trailing_gaps(spark):
    series_df = spark.createDataFrame(
        [(None, date(2024, 2, 1), 5), (None, date(2024, 4, 1), None)],
        "key int, month date, n int",
    )
    filled_df = fill_gaps(
        series_df, ["key"], "month", ["n"], date(2024, 5, 1), date(2024, 1, 1), "month"
    )
    expected = [(1, False, 0), (2, True, 5), (3, False, 0), (4, True, 0), (5, False, 0)]
    assert_same_rows(filled_df.select(F.month("month"), "observed", "n"), expected)


@pytest.mark.parametrize("stretch_length", [1, 7, 10_000])
def test_previous_event_matches_window_lag_for_any_bucket_size(spark, stretch_length):
    events_df = spark.range(600).selectExpr(
        "if(id % 3 = 0, NULL, hash(id) % 20) AS key", "id"
    )
    actual_df = with_previous_event(
        events_df, ["key"], ["id"], ["id"], F.expr(f"id DIV {stretch_length}")
    )
    expected_df = events_df.withColumn(
        "lag", F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(actual_df.select("key", "id", "previous.id"), expected_df)


def test_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        ranked_df = with_row_number(spark.range(5000).repartition(5), [F.desc("id")])
        assert_same_rows(ranked_df, [(5000 - row_id, row_id) for row_id in range(5000)])


def test_ranking_handles_small_and_empty_inputs(spark):
    with settings(spark, NO_COALESCE_CONF):
        small_df = spark.range(0, 3, 1, 8)
        assert_same_rows(top_k(small_df, [F.desc("id")], 5), [(1, 2), (2, 1), (3, 0)])
        assert_same_rows(
            with_row_number(small_df, [F.desc("id")]), [(1, 2), (2, 1), (3, 0)]
        )
        assert_same_rows(with_row_number(small_df.where("id < 0"), ["id"]), [])


def test_one_edit_matching_agrees_with_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(letters) for size in range(6) for letters in product("ab𐐅", repeat=size)
    ]
    candidates = list(zip(rng.choices(texts, k=40) + [""], rng.sample(range(100), 41)))
    expected = {}
    for text in texts:
        matching_candidates = [
            (int(text != candidate_text), candidate_id)
            for candidate_text, candidate_id in candidates
            if text == candidate_text or is_one_edit_apart(text, candidate_text)
        ]
        if matching_candidates:
            expected[text] = min(matching_candidates)
    matches_df = match_within_one_edit(
        spark.createDataFrame(
            [(text,) for text in [*texts, "a" * 100_000]], "text string"
        ),
        spark.createDataFrame(candidates, "text string, candidate int"),
    )
    assert collect_by_key(matches_df, "text", "distance", "candidate") == expected


def test_one_edit_matching_handles_very_long_strings(spark):
    text = "".join(random.Random(2).choices("abc", k=100_000))
    edited = text[:500] + "x" + text[501:]
    matches_df = match_within_one_edit(
        spark.createDataFrame([(edited,), (edited + "x",)], "text string"),
        spark.createDataFrame([(text, 7)], "text string, candidate int"),
    )
    assert collect_by_key(matches_df, "text", "distance", "candidate") == {
        edited: (1, 7)
    }


def test_exploded_join_keys_are_not_broadcast_even_for_small_inputs(spark):
    prefix = "ab" * 200
    queries_df = spark.createDataFrame(
        [(f"{prefix}{n}?",) for n in range(10, 60)], "text string"
    )
    candidates = [(f"{prefix}{n}!", n) for n in range(10, 60)]
    with executed_plans(spark) as plans:
        matches_df = match_within_one_edit(
            queries_df, spark.createDataFrame(candidates, "text string, candidate int")
        )
        actual = collect_by_key(matches_df, "text", "distance", "candidate")
    assert actual == {f"{prefix}{n}?": (1, n) for n in range(10, 60)}
    (explode_plan,) = [plan for plan in plans if "posexplode" in plan]
    assert "BroadcastExchange" not in explode_plan


def test_resolve_chains_returns_null_for_cycles_and_chains_over_max_hops(spark):
    edges = [(node, node - 1) for node in range(1, 41)] + [
        (50, 51),
        (51, 50),
        (52, 52),
        (53, 50),
    ]
    resolved_df = resolve_chains(
        spark.createDataFrame(edges, "source int, target int"), max_hops=30
    )
    expected = {node: (0, node) if node <= 30 else (None, None) for node, _ in edges}
    assert collect_by_key(resolved_df, "source", "target", "hops") == expected


def test_bfs_has_no_depth_limit_and_breaks_ties_by_smallest_start_node(spark):
    edges = [(node, (node + step) % 56) for node in range(56) for step in (1, -1)] + [
        (99, 0)
    ]
    visited_df = multi_source_bfs(
        spark.createDataFrame([(0,), (28,)], "node int"),
        spark.createDataFrame(edges, "source int, target int"),
    )
    expected = {
        node: min((node, 0), (56 - node, 0), (abs(node - 28), 28)) for node in range(56)
    }
    assert collect_by_key(visited_df, "node", "depth", "start") == expected


def test_page_rank_matches_power_iteration_for_hub_in_cycle(spark):
    cycle_edges = [(node, (node + 1) % 5) for node in range(5)]
    edges = cycle_edges + [(node, 0) for node in range(5, 195)]
    scores_df = page_rank(
        spark.range(200).toDF("node"),
        spark.createDataFrame(edges, "source long, target long"),
    )
    expected = [1 / 200] * 200
    for _ in range(300):
        next_scores = [(0.15 + 0.85 * sum(expected[195:])) / 200] * 200
        for source, target in edges:
            next_scores[target] += 0.85 * expected[source]
        expected = next_scores
    assert collect_by_key(scores_df, "node", "score") == pytest.approx(
        dict(enumerate(expected)), rel=0.001
    )

"""Tests for the physical plan properties that jobs need to run at scale."""

import random
import re

import pytest
from pyspark.sql import functions as F

from swingwatch.operators.joins import lookup_join
from swingwatch.plans.alerts import explanations, history, reports
from swingwatch.plans.estimates.claims import approx_heavy_providers
from swingwatch.plans.pages import changes, extraction, ranking, stages
from swingwatch.plans.quality.keys import dimension_key_audit
from swingwatch.plans.quality.repeats import resubmitted_claims
from swingwatch.plans.volume import breakdowns
from swingwatch.plans.warehouse import Warehouse
from swingwatch.sources.feeds import Feed
from tests.support.compare import assert_same_rows, get_final_plan, rows, settings
from tests.support.tables import Claim, Response, write_claims, write_responses

# Disable broadcast joins and partition coalescing so that small tables behave like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def test_date_filter_is_pushed_down_and_facts_are_not_shuffled(spark, sample):
    plan = get_final_plan(reports.monthly_alerts(spark, sample))
    (scan,) = find_file_scans(plan, "fact_claim")
    assert "GreaterThanOrEqual(dimdatereceivedkey" in scan
    assert "claimkey" not in scan and "loadedat" not in scan
    assert plan.count("BroadcastHashJoin") == 10
    assert "Python" not in plan and "SinglePartition" not in plan


def test_facts_are_not_shuffled_when_providers_exceed_broadcast_threshold(
    spark, tmp_path
):
    amounts_by_provider = {1: 100, 2: 10, 99: 1000, None: 1000}
    claims = [Claim("A", None, "2024-05-10", 60)] + [
        Claim("A", None, "2024-06-10", amount, keys={"dimproviderkey": key})
        for key, amount in amounts_by_provider.items()
    ]
    unused_providers = [
        (random.Random(seed).getrandbits(62), None) for seed in range(100_000)
    ]
    source = write_claims(
        tmp_path, claims, dim_provider=[(2, "listed twice"), *unused_providers]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        alerts_df = reports.monthly_alerts(spark, source)
        assert rows(alerts_df, "charges", "charges_change") == [(120, 2.0)]
        _, _, pre_aggregation_plan = get_final_plan(alerts_df).rpartition("partial_sum")
    assert pre_aggregation_plan.count("BroadcastHashJoin") == 10
    assert (
        "hashpartitioning" not in pre_aggregation_plan
        and "dim_provider" not in pre_aggregation_plan
    )


def largest_partition_share(df) -> float:
    sizes = [
        size for (size,) in rows(df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    return max(sizes) / sum(sizes)


def test_row_level_joins_avoid_skew_on_hot_account_and_provider(spark, awkward):
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "16"}):
        claims = Warehouse.open(spark, awkward).claims()
        assert (
            largest_partition_share(claims.by_account) < 0.2
            and largest_partition_share(claims.rows()) < 0.2
        )


def test_resubmitted_claims_avoids_skew_with_random_claim_keys(spark, tmp_path):
    rng = random.Random(4)
    claims = [
        Claim("A", None, "2024-06-10", 5, key=rng.getrandbits(63))
        for _ in range(20_000)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        resubmitted_df = resubmitted_claims(spark, write_claims(tmp_path, claims))
        assert (
            resubmitted_df.count() == 19_999
            and largest_partition_share(resubmitted_df) < 0.2
        )


def test_extracts_all_unclosed_items_without_truncation(spark, tmp_path):
    page = "".join(f"<li>Name {index:05d}\n" for index in range(19_999))
    items_df = extraction.html_list_items(
        spark, write_responses(tmp_path, [Response("a", page)])
    )
    lengths = rows(items_df.select("pos", F.octet_length("text")))
    assert sorted(lengths) == [(pos, 11 * (19_999 - pos)) for pos in range(19_999)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_distributes_hot_and_null_keys_without_changing_results(spark, how):
    facts_df = spark.range(9000).selectExpr("id", "array(7, NULL, id)[id % 3] AS key")
    lookup_df = spark.range(5000).selectExpr("int(id % 4000) AS key", "id AS value")
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "32"}):
        salted_df = lookup_join(facts_df, lookup_df, "key", how, spread_by=["id"])
        assert largest_partition_share(salted_df) < 0.15
        assert_same_rows(salted_df, facts_df.join(lookup_df, "key", how))


def test_salting_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(0, 9000, 1, 30).selectExpr(
        "7L AS key", "'same' AS value"
    )
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "32"}):
        joined_df = lookup_join(
            duplicates_df, spark.range(10).toDF("key"), "key", spread_by=["value"]
        )
        assert largest_partition_share(joined_df) < 0.2


@pytest.mark.parametrize(
    "job",
    [
        reports.segment_reconciliation,
        history.alert_episodes,
        breakdowns.top_clients_by_group,
        dimension_key_audit,
        approx_heavy_providers,
    ],
)
def test_fact_table_is_scanned_once(spark, awkward, job):
    plan = get_final_plan(job(spark, awkward))
    assert len(find_file_scans(plan, "fact_claim")) == 1
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize(
    "job",
    [
        breakdowns.top_clients_by_group,
        explanations.alert_provider_drivers,
        explanations.alert_audit_sample,
    ],
)
def test_top_k_per_group_uses_partial_window_group_limit(spark, awkward, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(job(spark, awkward))
    )


@pytest.mark.parametrize(
    "job, kinds_of_page",
    [
        (extraction.html_list_items, 1),
        (extraction.html_anchors, 1),
        (changes.page_view_swings, 1),
        (changes.list_membership_changes, 1),
        (ranking.entity_hits, 2),
    ],
)
def test_html_udf_is_evaluated_once_per_page_type(spark, awkward, job, kinds_of_page):
    plan = get_final_plan(job(spark, awkward))
    assert plan.count("ArrowEvalPython") == plan.count("scan_html(") == kinds_of_page


def test_top_scores_avoids_global_sort(spark, awkward):
    plan = get_final_plan(stages.top_scores(spark, awkward))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert all(
        "StringStartsWith(url" in scan for scan in find_file_scans(plan, "responses")
    )


def test_streaming_batches_run_with_adaptive_execution(spark, awkward, tmp_path):
    feed, plans = Feed(), []
    stream = feed.read(spark, awkward, "fact_claim", tmp_path)
    feed.follow(
        stream,
        lambda batch_df, _: plans.append(get_final_plan(batch_df.groupBy().count())),
        tmp_path,
    )
    assert len(plans) == 3 and all("AdaptiveSparkPlan" in plan for plan in plans)

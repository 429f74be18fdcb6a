from pyspark.sql import functions as F

from swingwatch.llm import findings
from tests.support.compare import assert_same_rows, get_final_plan, settings


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(1000).select(F.xxhash64("id"))
    candidates_df, unmatched_df = findings.split_by_bloom_filter(
        spark.range(100_000), F.xxhash64("id"), keys_df
    )
    assert (
        candidates_df.where("id < 1000").count() == 1000
        and candidates_df.count() < 1020
    )
    assert candidates_df.count() + unmatched_df.count() == 100_000


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(findings, "MAX_CELLS", 1)
    df = spark.range(300)
    findings_df = spark.range(100).selectExpr("id AS key", "-id AS value")
    expected = [(n, -n if n < 100 else None) for n in range(300)]
    assert_same_rows(findings.join_findings(df, F.col("id"), findings_df), expected)
    assert_same_rows(
        findings.exclude_keys(df, F.col("id"), findings_df), spark.range(100, 300)
    )


def test_only_bloom_filter_candidates_are_shuffled(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = findings.exclude_keys(
            spark.range(300), F.col("id"), spark.range(9).toDF("key")
        )
        plan_above_join, _ = get_final_plan(filtered_df).split("SortMergeJoin")
    assert "BroadcastHashJoin" not in plan_above_join


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=60).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )
    findings_df = spark.range(90_000).selectExpr("id AS key", "id + 1 AS value")
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        joined_df = findings.join_findings(
            skewed_df, F.col("id"), findings_df, salted=True
        )
        by_partition = joined_df.select(
            "*", F.spark_partition_id().alias("task")
        ).groupBy("task")
        row_counts = [
            count
            for _, count in by_partition.agg(
                F.expr("count_if(value = id + 1)")
            ).collect()
        ]
    assert sum(row_counts) == 90_000 and max(row_counts) < 22_500

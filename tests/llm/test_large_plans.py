"""Check that shuffle joins (large corpora) return the same rows as broadcast joins (small ones)."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from swingwatch.llm import jobs
from swingwatch.llm.url_lists import apply_url_rules
from tests.support.compare import assert_same_rows, rows, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "job",
    [
        jobs.benchmark_contamination,
        jobs.personal_data_findings,
        jobs.rule_verdicts,
        corpus_pipeline.run,
    ],
    ids=lambda job: job.__name__,
)
def test_edge_case_results_match_with_broadcast_disabled(spark, odd_corpus, job):
    expected = rows(job(spark, odd_corpus))
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(job(spark, odd_corpus), expected)


def test_url_rules_preserve_input_columns_that_collide_with_internal_names(spark):
    entry = ("spam", "bad.example", "block", "2024-01-01")
    entries_df = spark.createDataFrame(
        [entry], ["list_name", "pattern", "action", "dated_at"]
    )
    captures = [
        ("https://bad.example/a", "2024-02-01"),
        ("https://good.example/", "2024-02-01"),
    ]
    extra_columns = dict.fromkeys(["salt", "key", "era"], F.lit("extra"))
    captures_df = spark.createDataFrame(captures, ["url", "fetched_at"]).withColumns(
        extra_columns
    )
    with settings(spark, NO_BROADCAST_CONF):
        actual = rows(apply_url_rules(captures_df, entries_df), "kept", *extra_columns)
    assert sorted(actual) == [
        (is_kept, "extra", "extra", "extra") for is_kept in (False, True)
    ]

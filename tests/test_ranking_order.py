"""Tests that the stored ranking is sorted by rank, both within and across output files."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from swingwatch.operators.ordering import with_row_number
from swingwatch.plans.pages.ranking import full_ranking
from swingwatch.sources.stored import StoredTable
from tests.support.compare import get_final_plan, rows, settings
from tests.support.tables import make_list_page, make_stats_page, write_responses

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_with_row_number_preserves_order_without_extra_sort(spark):
    with settings(spark, NO_COALESCE_CONF):
        ranked_df = with_row_number(
            spark.range(5000).repartition(5), [F.desc("id")], keep_order=True
        )
        plan = get_final_plan(ranked_df)
    assert rows(ranked_df) == [(rank, 5000 - rank) for rank in range(1, 5001)]
    assert "Sort" not in plan and "Exchange" not in plan


def test_full_ranking_is_sorted_across_output_files(spark, tmp_path):
    views = {f"name {index}": index % 7 for index in range(200)}
    pages = [
        make_list_page("all", *views),
        *(make_stats_page(*entry) for entry in views.items()),
    ]
    with settings(spark, NO_COALESCE_CONF):
        full_ranking(
            spark, write_responses(tmp_path / "log", pages), output=tmp_path / "out"
        )
    (data_dir,) = StoredTable(spark, tmp_path / "out").current_folders()
    files = sorted(Path(data_dir).glob("*.parquet"))
    stored_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    ranked_names = sorted(views, key=lambda name: (views[name], name), reverse=True)
    assert len(files) > 1
    assert [(row["place"], row["name"]) for row in stored_rows] == list(
        enumerate(ranked_names, start=1)
    )

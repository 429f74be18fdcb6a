import pytest

from swingwatch.operators.joins import lookup_join
from tests.support.compare import assert_same_rows, settings


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_lookup_join_avoids_salt_column_name_collisions(spark, threshold):
    facts_df = spark.range(3).selectExpr("id AS key", "id * 10 AS Salt")
    lookup_df = spark.range(2).selectExpr("id AS key", "'sea' AS salt_")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = lookup_join(facts_df, lookup_df, "key", "left", spread_by=["Salt"])
        assert joined_df.columns == ["key", "Salt", "salt_"]
        assert_same_rows(joined_df, [(0, 0, "sea"), (1, 10, "sea"), (2, 20, None)])

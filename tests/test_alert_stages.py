"""Check each monthly alert stage against hand-computed results for ten claims.

The run date is 2024-06-20, so the window starts on 2024-02-21 and the projection factor is 1.5.
"""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from swingwatch.plans.alerts import stages
from tests.support.compare import assert_same_rows, rows
from tests.support.tables import Claim, write_claims

A = ("A", "Dental")
B = ("B", "Vision")
C = ("C", "Workers Comp")
CLAIMS = [
    Claim(*A, "2024-02-20", 7),
    Claim(*A, "2024-02-21", 100),
    Claim(*A, "2024-04-30", 120, count=2),
    Claim(*A, "2024-06-20", 100),
    Claim(*A, "2024-06-21", 9),
    Claim(*A, "2024-06-01", 50, eligibility="eligible"),
    Claim(*B, "2024-05-31", 0),
    Claim(*B, "2024-06-01", 10),
    Claim(*C, "2024-05-31", 200),
    Claim(*C, "2024-06-01", "100.25"),
]
CLIENT_MONTH_SCHEMA = "client string, month_id int"
EXPECTED = {
    stages.eligible_claim_rows: (
        "claimkey bigint",
        list(zip([1, 2, 3, 4, 5, 7, 8, 9, 10])),
    ),
    stages.window_claim_rows: ("claimkey bigint", list(zip([2, 3, 4, 6, 7, 8, 9, 10]))),
    stages.product_group_members: (
        "product string, product_group string, fact_rows bigint",
        [
            ("Dental", "Dental", 6),
            ("Vision", "Group Health", 2),
            ("Workers Comp", "WC", 2),
        ],
    ),
    stages.receipt_months: (
        "month_id int, calendar_month_id int, fact_rows bigint",
        [
            (202402, 202402, 2),
            (202404, 202404, 1),
            (202405, 202405, 2),
            (202406, 202406, 5),
        ],
    ),
    stages.receipt_day_factors: (
        "day date, fact_rows bigint, factor double",
        [
            (date(2024, 2, 20), 1, 29 / 20),
            (date(2024, 2, 21), 1, 29 / 21),
            (date(2024, 4, 30), 1, 1.0),
            (date(2024, 5, 31), 2, 1.0),
            (date(2024, 6, 1), 3, 30.0),
            (date(2024, 6, 20), 1, 1.5),
            (date(2024, 6, 21), 1, 30 / 21),
        ],
    ),
    stages.monthly_totals: (
        f"{CLIENT_MONTH_SCHEMA}, claims bigint, charges decimal(28,2)",
        [
            ("A", 202402, 1, 100),
            ("A", 202404, 2, 120),
            ("A", 202406, 1, 100),
            ("B", 202405, 1, 0),
            ("B", 202406, 1, 10),
            ("C", 202405, 1, 200),
            ("C", 202406, 1, Decimal("100.25")),
        ],
    ),
    stages.previous_months: (
        f"{CLIENT_MONTH_SCHEMA}, month_id_prev int, claims_prev bigint, charges_prev decimal(28,2)",
        [
            ("A", 202402, None, None, None),
            ("A", 202404, 202402, 1, 100),
            ("A", 202406, 202404, 2, 120),
            ("B", 202405, None, None, None),
            ("B", 202406, 202405, 1, 0),
            ("C", 202405, None, None, None),
            ("C", 202406, 202405, 1, 200),
        ],
    ),
    stages.monthly_differences: (
        f"{CLIENT_MONTH_SCHEMA}, claims_diff bigint, charges_diff decimal(28,2)",
        [
            ("A", 202402, None, None),
            ("A", 202404, 1, 20),
            ("A", 202406, -1, -20),
            ("B", 202405, None, None),
            ("B", 202406, 0, 10),
            ("C", 202405, None, None),
            ("C", 202406, 0, Decimal("-99.75")),
        ],
    ),
    stages.projected_months: (
        f"{CLIENT_MONTH_SCHEMA}, claims_projected double, charges_projected double",
        [
            ("A", 202402, 1.5, 150.0),
            ("A", 202404, 3.0, 180.0),
            ("A", 202406, 1.5, 150.0),
            ("B", 202405, 1.5, 0.0),
            ("B", 202406, 1.5, 15.0),
            ("C", 202405, 1.5, 300.0),
            ("C", 202406, 1.5, 150.375),
        ],
    ),
    stages.monthly_changes: (
        f"{CLIENT_MONTH_SCHEMA}, claims_change double, charges_change double",
        [
            ("A", 202402, None, None),
            ("A", 202404, 2.0, 0.8),
            ("A", 202406, -0.25, 0.25),
            ("B", 202405, None, None),
            ("B", 202406, 0.5, math.inf),
            ("C", 202405, None, None),
            ("C", 202406, 0.5, 150.375 / 200 - 1),
        ],
    ),
    stages.running_month_changes: (
        "client string, charges_change double",
        [("A", 0.25), ("B", math.inf), ("C", 150.375 / 200 - 1)],
    ),
    stages.swings_of_any_month: (
        CLIENT_MONTH_SCHEMA,
        [("A", 202404), ("A", 202406), ("B", 202406)],
    ),
    stages.routed_alerts: ("client string, segment string", [("A", "Dental")]),
}


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory) -> str:
    return write_claims(tmp_path_factory.mktemp("stages"), CLAIMS)


@pytest.mark.parametrize("stage", EXPECTED, ids=lambda stage: stage.__name__)
def test_stage_returns_expected_schema_and_rows(spark, warehouse, stage):
    schema_ddl, expected = EXPECTED[stage]
    schema = StructType.fromDDL(schema_ddl)
    result_df = stage(spark, warehouse).select(schema.names)
    assert result_df.schema.simpleString() == schema.simpleString()
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("semi, expected", [(False, [1, 4, 4]), (True, [1, 4])])
def test_code_join_drops_unmatched_facts_and_fans_out_unless_semi(
    spark, tmp_path, semi, expected
):
    key_overrides = [
        {},
        {"dimnetworkkey": None},
        {"dimclaimtypekey": 21},
        {"dimproviderkey": 2},
    ]
    claims = [Claim(*A, "2024-06-01", 1, keys=keys) for keys in key_overrides]
    source = write_claims(tmp_path, claims, dim_provider=[(2, "listed again")])
    matched_df = stages.facts_with_known_codes(spark, source, semi=semi)
    assert sorted(key for (key,) in rows(matched_df, "claimkey")) == expected

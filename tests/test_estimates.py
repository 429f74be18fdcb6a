from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

from swingwatch.plans.estimates.claims import (
    approx_active_providers,
    approx_charge_quantiles,
)
from swingwatch.plans.estimates.popularity import approx_hits_percentile
from tests.support.compare import rows, run_sql
from tests.support.plain_pages import PlainLog
from tests.support.tables import Claim, write_claims


def test_approx_provider_counts_are_within_tolerance(spark, tables):
    exact_counts = {
        row[:2]: row[2] for row in run_sql(tables, "active_providers").fetchall()
    }
    actual = rows(approx_active_providers(spark, tables))
    assert (
        len(actual) == len(exact_counts)
        and {row[:2] for row in actual} == exact_counts.keys()
    )
    errors = [
        (abs(row[2] - exact_counts[row[:2]]), exact_counts[row[:2]]) for row in actual
    ]
    assert all(error <= max(0.15 * exact, 3) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.95 * len(
        errors
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark, tables):
    query = "SELECT product, month_id, cmallowed FROM result ORDER BY cmallowed"
    amounts_by_group = defaultdict(list)
    for product, month, amount in run_sql(tables, "eligible_claims", query).fetchall():
        if month is not None and amount is not None:
            amounts_by_group[product, month].append(amount)
    actual = rows(approx_charge_quantiles(spark, tables))
    assert len(actual) == len(amounts_by_group)
    for product, month, count, *quantiles in actual:
        amounts = amounts_by_group[product, month]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_quantiles_preserve_decimals_beyond_double_precision(spark, tmp_path):
    amount = "9999999999999999.99"
    source = write_claims(tmp_path, [Claim("A", "Dental", "2024-06-01", amount)])
    assert rows(approx_charge_quantiles(spark, source), "p50") == [(Decimal(amount),)]


def test_hit_percentiles_are_monotonic_and_within_tolerance(spark, tables):
    hits_by_name = {
        name: hits for name, hits in PlainLog(tables).name_scores() if hits != -1
    }
    actual = rows(approx_hits_percentile(spark, tables))
    assert sorted(row[:2] for row in actual) == sorted(hits_by_name.items())
    sorted_hits = sorted(hits_by_name.values())
    cdf_points = sorted({row[1:] for row in actual})
    assert [hits for hits, _ in cdf_points] == sorted(set(sorted_hits))
    assert [percentile for _, percentile in cdf_points] == sorted(
        percentile for _, percentile in cdf_points
    )
    for hits, percentile in cdf_points:
        assert abs(percentile - bisect_right(sorted_hits, hits) / len(actual)) <= 0.01

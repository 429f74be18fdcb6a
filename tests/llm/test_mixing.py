from collections import Counter

import pytest

from swingwatch.llm.mixing import Mixture, named_weights
from tests.support.compare import assert_same_rows, collect_by_key, get_final_plan, rows

WEIGHTS = named_weights({"large": 1, "small": 10, None: 1})


@pytest.fixture(scope="module")
def documents(spark):
    source_expr = """CASE WHEN id < 1000 THEN 'small' WHEN id < 2000 THEN 'unnamed'
                     WHEN id < 40000 THEN 'large' END"""
    return spark.range(60_000).selectExpr(
        "id AS doc_id", "'word' AS text", f"{source_expr} AS source"
    )


@pytest.fixture(scope="module")
def mixture(documents):
    return Mixture(documents, WEIGHTS, [0.1, 0.9, 5])


@pytest.mark.parametrize(
    "budget, words",
    [
        (0.1, {"small": 2000, "large": 2000, None: 2000}),
        (0.9, {"small": 2000, "large": 26_000, None: 26_000}),
        (5, {"small": 2000, "large": 76_000, None: 40_000}),
    ],
)
def test_word_counts_match_capped_targets_exactly(mixture, budget, words):
    assert (
        collect_by_key(
            mixture.documents(budget).groupBy("source").count(), "source", "count"
        )
        == words
    )


def test_smaller_mixture_is_subset_of_larger_mixture(mixture):
    small, large = (Counter(rows(mixture.documents(budget))) for budget in (0.1, 0.9))
    assert small < large and max(large.values()) == 1


def test_mixture_depends_on_seed_but_not_partitioning(documents, mixture):
    repartitioned = Mixture(documents.repartition(3), WEIGHTS, [0.1])
    assert_same_rows(repartitioned.documents(0.1), mixture.documents(0.1))
    reseeded = Mixture(documents, WEIGHTS, [0.1], seed=1)
    assert set(rows(reseeded.documents(0.1))) != set(rows(mixture.documents(0.1)))


def test_documents_are_neither_sorted_nor_shuffled(mixture):
    plan = get_final_plan(mixture.documents(0.1))
    assert "Sort" not in plan and "partitioning" not in plan and "Python" not in plan


def test_unplanned_budget_raises_value_error(mixture):
    with pytest.raises(ValueError, match="planned"):
        mixture.documents(0.5)

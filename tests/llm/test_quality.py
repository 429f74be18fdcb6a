import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from swingwatch.llm.corpus import sample_labelled_documents
from swingwatch.llm.quality_rules import apply_quality_rules, fit_beta_prior
from swingwatch.llm.quality_votes import (
    KnnQualityModel,
    fit_quality_model,
    score_quality,
    term_weights,
    predict_knn_scores,
)
from tests.llm.corpora import make_document, make_df, make_documents_df, generate_text
from tests.support.compare import collect_by_key, rows


def labels(spark, label_values):
    return spark.createDataFrame(
        list(enumerate(label_values)), "doc_id long, label int"
    )


def test_quality_rules_at_threshold_boundaries(spark):
    def make_distinct_words(count: int) -> str:
        return " ".join(f"w{n}" for n in range(count))

    expected = {
        make_distinct_words(49): False,
        make_distinct_words(50): True,
        make_distinct_words(50) + " again" * 50: True,
        make_distinct_words(50) + " again" * 51: False,
        make_distinct_words(50) + "#" * 5: True,
        make_distinct_words(50) + "#" * 6: False,
        make_distinct_words(50) + "\nrefrain" * 3: True,
        **{make_distinct_words(count): True for count in range(60, 70)},
    }
    actual = collect_by_key(
        apply_quality_rules(make_documents_df(spark, list(expected))), "doc_id", "kept"
    )
    assert actual == dict(enumerate(expected.values()))


def test_rejects_host_with_high_failure_rate_unless_sample_is_small(spark):
    host_counts = {f"good{n}": (n % 4, 20) for n in range(40)} | {
        "poor": (40, 20),
        None: (2, 1),
    }
    documents = [
        make_document(0, text, source=host and f"https://{host}/page")
        for host, (failing, passing) in host_counts.items()
        for text in ["short"] * failing + [generate_text(1)] * passing
    ]
    result_df = apply_quality_rules(
        make_df(spark, documents), F.parse_url("source", F.lit("HOST"))
    )
    kept_counts = collect_by_key(
        result_df.where("kept").groupBy("host").count(), "host", "count"
    )
    assert kept_counts == {
        host: passing for host, (_, passing) in host_counts.items() if host != "poor"
    }


def test_recovers_beta_prior_from_noisy_failure_rates(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 30, 20_000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = spark.createDataFrame(
        pa.table({"host_documents": doc_counts, "host_failures": failures})
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)


def test_batched_knn_scores_match_brute_force_and_detect_low_quality_text(spark):
    # Deliberately corrupt every third text.
    texts = [generate_text(n).replace(" ", " " if n % 3 else "$$ ") for n in range(600)]
    model = fit_quality_model(
        make_documents_df(spark, texts),
        labels(spark, [int(n % 3 > 0) for n in range(60)]),
    )
    scores = collect_by_key(
        score_quality(make_documents_df(spark, texts), model, 25), "doc_id", "score"
    )
    for doc_id, text in enumerate(texts):
        vector = term_weights(pa.array([text]))[0] @ model.basis
        similarities = [
            vector @ train_vector / np.linalg.norm(vector)
            for train_vector in model.vectors
        ]
        weights, neighbour_labels = zip(*sorted(zip(similarities, model.labels))[-25:])
        assert scores[doc_id] == pytest.approx(
            np.average(neighbour_labels, weights=weights)
        )
        assert (scores[doc_id] >= 0.7) == (doc_id % 3 > 0)


def test_knn_includes_tied_neighbours_and_excludes_dissimilar_ones():
    vectors = np.array([[1.0, 0], [1, 0], [1, 0], [1, 0], [-1, 0]])
    model = KnnQualityModel(np.eye(2), vectors, np.array([1.0, 1, 1, 0, 1]))
    assert list(predict_knn_scores(np.array([[1.0, 0], [0, 1], [0, 0]]), model, 1)) == [
        0.75,
        0,
        0,
    ]


def test_training_sample_respects_size_limits_and_is_deduplicated(spark):
    documents_df = make_documents_df(spark, [f"text {n % 100:05d}" for n in range(300)])
    labels_df = labels(spark, [int(n % 100 < 10) for n in range(300)])

    def count_samples_by_label(*limits, **options):
        sample_df = sample_labelled_documents(
            documents_df.union(documents_df), labels_df, *limits, **options
        )
        return dict(rows(sample_df.groupBy("label").count()))

    assert sum(count_samples_by_label(30, 10**6).values()) == 30
    assert count_samples_by_label(30, 150, per_label=True) == {0: 15, 1: 10}

"""Tests for secret scanning. All credentials are synthetic."""

import random

from pyspark.sql import functions as F

from swingwatch.llm.credentials import OwnershipConfig, redact_secrets, scan_secrets
from swingwatch.llm.jobs import secret_findings
from swingwatch.llm.spans import format_spans
from tests.llm import plain
from tests.llm.corpora import make_document, make_df, make_documents_df, write_corpus
from tests.support.compare import assert_same_rows, collect_by_key

SHARED_AWS_KEY = "AKIA" + "Q7W3E9R1T5Y8U2I4"
SINGLE_OWNER_PASSWORD = "n8Vt2QzX6kLp"
HIGH_ENTROPY_TOKEN = "xK9_mQ2vL7pR4tW8yZ3bN6cD1fG5"


def corpus(spark):
    return make_df(
        spark,
        [
            *(
                make_document(n, f"guide {n}: {SHARED_AWS_KEY}", source=f"owner{n % 3}")
                for n in range(5)
            ),
            *(
                make_document(
                    n, f"app {n} password={SINGLE_OWNER_PASSWORD}", source="one"
                )
                for n in range(10, 16)
            ),
            *(
                make_document(n, f"leak {HIGH_ENTROPY_TOKEN}", source=f"mirror{n}")
                for n in range(20, 26)
            ),
            make_document(
                30, "token: changeme123 docs/Getting_Started/Chapter12/Overview"
            ),
            make_document(31, None),
        ],
    )


def test_ownership_counts_distinguish_examples_from_live_credentials(spark):
    secrets_by_id = collect_by_key(scan_secrets(corpus(spark)), "doc_id", "secrets")
    assert secrets_by_id[0] == [("access", 9, 29, "example", 5, 3)]
    assert secrets_by_id[10] == [
        ("assign", 7, 28, "live", 6, 1),
        ("live", 16, 28, "live", 6, 1),
    ]
    assert secrets_by_id[20] == [("live", 5, 33, "live", 1, 6)]
    assert secrets_by_id[30] == [("assign", 0, 18, "weak", 1, 1)]
    assert secrets_by_id[31] == []


def test_repository_column_is_configurable(spark):
    scanned_df = scan_secrets(
        corpus(spark), OwnershipConfig(repository="doc_id", example_owners=4)
    )
    spans_by_id = collect_by_key(
        scanned_df.withColumn("spans", format_spans(F.col("secrets"))),
        "doc_id",
        "spans",
    )
    assert spans_by_id[0] == "access:9:29,live:9:29" and spans_by_id[20] == ""


def test_redacts_all_secrets_except_examples(spark):
    redacted = collect_by_key(redact_secrets(corpus(spark)), "doc_id", "text")
    assert [redacted[n] for n in (0, 10, 20, 31)] == [
        f"guide 0: {SHARED_AWS_KEY}",
        "app 10 [SECRET]",
        "leak [SECRET]",
        None,
    ]


def test_overlapping_spans_are_redacted_once(spark):
    text = f"😀 secret = {'0123456789abcdef' * 2}\ufeff and {SHARED_AWS_KEY}"
    redacted = collect_by_key(
        redact_secrets(make_documents_df(spark, [text])), "doc_id", "text"
    )
    assert redacted == {0: "😀 [SECRET]\ufeff and [SECRET]"}


def test_findings_match_reference_on_random_text(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "to\u212aen",
        *"=: '\n",
        "AKIA",
        "ABC123",
        "abcdef01",
        "😀",
    ]
    texts = [
        "".join(rng.choices(fragments, [2] * 10 + [9, 1], k=120)) for _ in range(300)
    ]
    source = write_corpus(
        tmp_path, documents=[make_document(*row) for row in enumerate(texts)]
    )
    expected = [
        (n, *plain.span_digest(text, plain.SECRET_PATTERNS))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(
        secret_findings(spark, source).drop("spans", "n_examples"), expected
    )

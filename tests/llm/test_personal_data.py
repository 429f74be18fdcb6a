"""Tests for PII sanitisation. All names, addresses and numbers are synthetic."""

import random

from swingwatch.llm.jobs import personal_data_findings
from swingwatch.llm.personal_data import DisclosureLimits, sanitise_personal_data
from tests.llm import plain
from tests.llm.corpora import make_document, make_documents_df, write_corpus
from tests.support.compare import assert_same_rows, collect_by_key, rows

COMMON_TEXT = "please write to the office about it or call"
TEXTS = [
    f"Please write to Quillfeather q@mail.example about it. {COMMON_TEXT} QUILLFEATHER.",
    "call Offenbaum +1 (555) 010-0199 or the office",
    "😀 4000 0000 0000 0002, 10.0.0.255",
    "Zyzzyva has no personal data: 10.0.0.256 4000000000000001 +1 555",
    None,
    *[COMMON_TEXT] * 60,
]


def test_masks_entities_and_generalises_or_removes_quasi_identifiers(spark):
    sanitised = collect_by_key(
        sanitise_personal_data(make_documents_df(spark, TEXTS)),
        "doc_id",
        "sanitised_text",
    )
    assert [sanitised[doc_id] for doc_id in range(len(TEXTS))] == [
        f"Please write to [REMOVED] [EMAIL] about it. {COMMON_TEXT} [REMOVED].",
        "call off… [PHONE] or the office",
        "😀 [CARD], [IP]",
        *TEXTS[3:],
    ]


def test_disclosure_risk_decreases_when_term_occurs_elsewhere(spark):
    # The name occurs in 2 of 66 documents, so it discloses log(33) / log(66) = 83.5% of the
    # phone number's information content.
    documents_df = make_documents_df(spark, [*TEXTS, "the Offenbaum office"])

    def get_sanitised_phone_text(**limits) -> str:
        sanitised_df = sanitise_personal_data(documents_df, DisclosureLimits(**limits))
        return collect_by_key(sanitised_df, "doc_id", "sanitised_text")[1]

    assert "Offenbaum" not in get_sanitised_phone_text(threshold=0.83)
    assert "Offenbaum" in get_sanitised_phone_text(threshold=0.84)


def test_detects_quasi_identifiers_at_any_distance_from_entity(spark):
    filler = " ".join([COMMON_TEXT] * 50)
    text = f"Quillfeather {filler} aq@x.example {filler} Zyzzyva"
    sanitised_df = sanitise_personal_data(
        make_documents_df(spark, [text, *[COMMON_TEXT] * 60])
    ).where("doc_id = 0")
    [(sanitised, kinds)] = sanitised_df.select(
        "sanitised_text", "personal_spans.kind"
    ).collect()
    assert sanitised == f"[REMOVED] {filler} [EMAIL] {filler} [REMOVED]"
    assert kinds == ["term", "email", "term"]


def test_counts_and_masks_every_term_entity_cooccurrence(spark):
    # The first name always co-occurs with the email address; the second does only half the time.
    texts = ["Quillfeather aq@x.example Zyzzyva", "Zyzzyva"]
    texts += [f"Quillfeather {COMMON_TEXT} aq@x.example"] * 3
    sanitised_df = sanitise_personal_data(
        make_documents_df(spark, [*texts, *[COMMON_TEXT] * 60])
    )
    sanitised = collect_by_key(sanitised_df, "doc_id", "sanitised_text")
    assert [sanitised[doc_id] for doc_id in range(5)] == [
        "[REMOVED] [EMAIL] Zyzzyva",
        "Zyzzyva",
        *[f"[REMOVED] {COMMON_TEXT} [EMAIL]"] * 3,
    ]


def test_findings_match_reference_on_random_text(spark, tmp_path):
    rng = random.Random(2)
    fragments = ["1", "0", "25", "256", "0000", "1.2", *".. -+(@a", "b.c", "😀"]
    texts = ["".join(rng.choices(fragments, k=300)) for _ in range(400)]
    texts += [
        "a@b.c+d@e.f",
        "1.2.3.4.5.6.7.8",
        "000000000000001.1.1.1",
        "99999999999.1.1.1",
    ]
    source = write_corpus(
        tmp_path, documents=[make_document(*row) for row in enumerate(texts)]
    )
    expected = [
        (n, *plain.span_digest(text, plain.PII_PATTERNS))
        for n, text in enumerate(texts)
    ]
    assert all(map(any, list(zip(*expected))[1:]))
    assert_same_rows(personal_data_findings(spark, source).drop("spans"), expected)


def test_handles_long_character_runs_and_many_matches(spark):
    long_runs = [
        "a" * 500_000 + "@",
        "1" * 500_000,
        "1 " * 200_000,
        "x@" + "a." * 200_000 + "a",
    ]
    many_emails = " ".join(f"é{n} p{n}@mail.example" for n in range(10_000))
    sanitised_df = sanitise_personal_data(
        make_documents_df(spark, [*long_runs, many_emails])
    )
    texts = [text for _, text in sorted(rows(sanitised_df, "doc_id", "sanitised_text"))]
    assert (
        texts[:4] == [*long_runs[:3], "[EMAIL]"] and texts[4].count("[EMAIL]") == 10_000
    )

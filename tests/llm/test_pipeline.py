"""Integration tests for the corpus pipeline. The credential used here is synthetic."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from swingwatch.llm.corpus import read_corpus
from swingwatch.llm.language import fit_language_filters, keep_known_languages
from swingwatch.llm.quality_votes import term_weights
from swingwatch.llm.toxicity import toxicity
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    make_document,
    make_df,
    generate_text,
    write_corpus,
)
from tests.support.compare import rows

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_docs = [
        make_document(doc_id, generate_text(doc_id, 400)) for doc_id in range(20)
    ]
    benchmark_text = generate_text(77, 30)
    dirty_docs = [
        make_document(20, "1234 5678"),
        make_document(21, clean_docs[3][1].upper()),
        make_document(22, f"{generate_text(22)} {benchmark_text}"),
        make_document(23, f"{generate_text(23)} api_key=R7f2Lq9Xw4Zt"),
    ]
    source = write_corpus(
        tmp_path, documents=clean_docs + dirty_docs, benchmark=[(1, benchmark_text)]
    )
    mixed_df = corpus_pipeline.run(spark, source).drop(*COLLIDING_COLUMNS)
    first_epoch = sorted(rows(mixed_df.where("epoch = 1").drop("epoch")))
    assert first_epoch == [
        *clean_docs,
        make_document(23, f"{generate_text(23)} [SECRET]"),
    ]
    word_count = sum(len(text.split()) for (text,) in rows(mixed_df, "text"))
    assert word_count == pytest.approx(1.5 * (20 * 400 + 121), abs=201)


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", 5),
        ("simhash_near_dedup", 7),
        ("benchmark_decontamination", 9),
        ("secret_scan", 0),
    ],
)
def test_stage_preserves_columns_of_edge_case_rows(spark, odd_corpus, name, dropped):
    documents_df = read_corpus(spark, odd_corpus)
    result_df = STAGES[name](spark, documents_df, odd_corpus)
    assert result_df.dtypes == documents_df.dtypes
    extra_values = [row[5:] for row in rows(result_df)]
    assert extra_values == [("extra",) * len(COLLIDING_COLUMNS)] * (
        documents_df.count() - dropped
    )


def test_language_stage_drops_unknown_same_script_language_and_keeps_known_ones(spark):
    # The languages are synthetic. The unknown one shares most of its syllables with "aa".
    unknown_text = generate_text(70).replace("ka", "vu").replace("mi", "dy")
    bilingual_text = f"{generate_text(71)} {generate_text(72, lang='bb')}"
    texts = [
        unknown_text,
        bilingual_text,
        generate_text(73),
        generate_text(74, 3),
        generate_text(75, lang="bb"),
    ]
    training_docs = [
        make_document(100 + n, generate_text(n, lang=lang), lang)
        for n in range(30)
        for lang in ("aa", "bb")
    ]
    documents_df = make_df(
        spark,
        training_docs + [make_document(n, text, None) for n, text in enumerate(texts)],
    )
    baseline_df = keep_known_languages(documents_df, fit_language_filters(documents_df))
    assert (0,) in rows(baseline_df, "doc_id")
    retained_ids = sorted(
        rows(STAGES["language_id"](spark, documents_df, ""), "doc_id")
    )
    assert retained_ids == [(1,), (2,), (3,), (4,), *(row[:1] for row in training_docs)]


def test_source_mixing_samples_edge_case_rows_at_most_twice(spark, odd_corpus):
    documents_df = read_corpus(spark, odd_corpus)
    mixed_df = STAGES["source_mixing"](spark, documents_df, odd_corpus)
    assert set(rows(mixed_df, "epoch")) == {(1,), (2,)}
    assert set(rows(mixed_df.drop("epoch"))) <= set(rows(documents_df.drop("epoch")))


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_executor_code_unpickles_without_package_installed(tmp_path):
    script = (
        "import pickle, sys, pyarrow; sys.modules['swingwatch'] = None;"
        "weights, _ = pickle.load(sys.stdin.buffer); print(len(weights(pyarrow.array(['a', 'b']))))"
    )
    payload = cloudpickle.dumps((term_weights, toxicity))
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert stdout.strip() == b"2"

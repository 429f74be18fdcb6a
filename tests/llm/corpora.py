"""Small test corpora. All text, credentials and personal data in them are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "key salt score lang_pred held_out draw label words length start spans secrets fingerprint root"
    " n_words n_hit size row origin copies epoch place kept host term kind personal_spans"
).split()

SYLLABLES = {
    "aa": "ka lo mi tu re sa no pe".split(),
    "bb": "schw ung ör ich tz äu st pf".split(),
}


def generate_text(seed: int, num_words: int = 120, lang: str = "aa") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_document(
    doc_id: int | None, text: str | None, lang="aa", source="web"
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: list[tuple], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_documents_df(spark: SparkSession, texts: list) -> DataFrame:
    return make_df(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the tables as Parquet, adding extra columns to test for name collisions."""
    for table_name in SCHEMAS:
        table = make_arrow_table(table_name, tables.get(table_name, []))
        for column in COLLIDING_COLUMNS:
            table = table.append_column(column, pa.repeat("extra", len(table)))
        pq.write_table(table, folder / f"{table_name}.parquet")
    return str(folder)


def read_stored_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def write_edge_case_corpus(folder: Path) -> str:
    """Write a corpus with nulls, empty and very long texts, duplicate rows and IDs, and unusual characters."""
    benchmark_text = generate_text(900, 25)
    suffix = f" {benchmark_text} mail zed@mail.example token = 'Zq81xT0pLm45vB' the end"
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "12 345 !!!",
        "x",
        "Two WORDS",
        "two words",
        "ÉCOLE İstanbul ΟΔΟΣ \U0001f600\xa0\U00010400\u2028x\x00y \x1c \ufeff",
        '\U0001f600 a@b.example,\ufeff 10.0.0.1 \U0001f600 PASSWD:"9f8e7d6c5b4a" ſecret=12345678',
        "one line\none line\n\n\none line \none line",
        generate_text(901, 60_000) + suffix,
        benchmark_text.upper().replace(" ", ", "),
        "a short Item here, and more",
    ]
    documents = [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    documents += [make_document(20, generate_text(20) + suffix, source=None)] * 3
    documents += [
        make_document(21, generate_text(21)),
        make_document(21, generate_text(22) + suffix, lang=None),
    ]
    documents += [
        make_document(None, generate_text(23)),
        make_document(None, generate_text(21)),
        (None,) * 5,
    ]
    documents += [
        make_document(
            doc_id, generate_text(doc_id, lang=lang), lang, f"site{doc_id % 3}"
        )
        for doc_id in range(30, 60)
        for lang in [["aa", "bb"][doc_id % 2]]
    ]
    labels = [(doc_id, doc_id % 5 > 0, doc_id % 7 == 0) for doc_id in range(60)]
    labels = [tuple(map(int, row)) for row in labels]
    labels += [(None, 1, 1), (31, None, None), (32, 0, 1), (33, 7, -1), (999, 1, 0)]
    benchmark = [
        (1, benchmark_text),
        (1, benchmark_text),
        (10, benchmark_text),
        (2, "Short item"),
        (3, None),
        (4, "?!"),
    ]
    benchmark += [(None, "two words")]
    return write_corpus(folder, documents=documents, labels=labels, benchmark=benchmark)

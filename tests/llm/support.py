"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import create_arrow_table, records, write_tables

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "text_hash _text_hash _doc_id key row words slice place _position _score _dropped _spans _text a.b".split()
CORPUS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "n_chars": "bigint",
    **dict.fromkeys(CONFLICTING_COLUMNS, "string"),
}


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def with_edge_case_rows(texts) -> list[tuple]:
    """Assign ids starting at 10, then append nulls, blanks, a long text, duplicate rows and ids, and extreme ids."""
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r\n"),
        (4, generate_text(-4, 30_000)),
        (5, generate_text(-5, 40)),
        (5, generate_text(-5, 40)),
        (6, generate_text(-6, 40)),
        (6, generate_text(-60_000, 40)),
        (7, "ÉCOLE İ K ΟΔΟΣ 😀 漢字かな a b c\x00d é"),
        (None, generate_text(-6, 40)),
        (None, None),
        (-(2**63), "lowest"),
        (2**62 + 1, "highest"),
    ]
    return [*enumerate(texts, start=10), *edge_cases]


def table(rows) -> pa.Table:
    documents = (
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or 0}
        for doc_id, text in rows
    )
    return create_arrow_table(
        CORPUS_SCHEMA,
        ({**row, **{name: name for name in CONFLICTING_COLUMNS}} for row in documents),
    )


def create_corpus_df(spark, rows):
    return spark.createDataFrame(table(rows))


def write_corpus(folder, rows, labels=(), benchmark=()) -> str:
    write_tables(folder)
    pq.write_table(table(rows), f"{folder}/documents.parquet")
    for name, schema, table_rows in [
        ("labels", {"doc_id": "bigint", "toxic": "int"}, labels),
        ("benchmark", {"item_id": "bigint", "text": "string"}, benchmark),
    ]:
        pq.write_table(
            create_arrow_table(schema, (dict(zip(schema, row)) for row in table_rows)),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def check_passthrough_and_collect(df, *added_columns: str) -> list[dict]:
    """Collect ``df``, asserting it has the corpus columns then ``added_columns``, with conflicting columns unchanged."""
    assert df.columns == [*CORPUS_SCHEMA, *added_columns]
    rows = records(df)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def pairs(rows) -> Counter:
    return Counter((row["doc_id"], row["text"]) for row in rows)


def rank(doc_id) -> float:
    return math.inf if doc_id is None else doc_id


def ascii_lower(text) -> str:
    return (text or "").encode().lower().decode()


def split_ascii_words(text) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def sha256(content) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def assert_native_plan(df) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("EvalPython", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )

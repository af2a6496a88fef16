"""Small document tables and pure-Python reference implementations for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_dir, table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "12 34 !!",
    "x",
    "Ünïcödé ΣΊΣΥΦΟΣ İstanbul é ́a 中文没有空格 😀😀 \x00 end",
    "no break    em  line\x85 \x1c 　 é \n",
    "it's  we'll\n\n  don't 'Tis <|endoftext|> a<|endoftext|>  <|startoftext|>b",
    "a" * 5000,
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of the texts, with sequential ids starting at 0."""
    return make_docs_df(spark, enumerate(texts))


def make_docs_df(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", records).repartition(3)


def with_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns, plus one containing a dot."""
    internal_names = (
        "_fields _found _row _doc_id variant _variant line lines words n i a.b".split()
    )
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*internal_names, *extra_names])
    )


def read_sample_rows(table_name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()


def generate_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str = "abé😀"
) -> str:
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text

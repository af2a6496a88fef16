import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows
from tests.support import data_dir

TABLES = ("documents", "benchmark", "labels", "pages")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write the smallest sample tables with synthetic edge-case rows appended, and return their directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows_by_table = {name: read_sample_rows(name) for name in TABLES}
    first_text = rows_by_table["documents"][0]["text"]
    extra_texts = [
        *EDGE_CASE_TEXTS,
        first_text,
        first_text.upper(),
        "The MIT  license; mit-LICENSE and GNU general\npublic license",
        "x y",
    ]
    rows_by_table["documents"] += [
        {"doc_id": 10_000 + i, "text": text} for i, text in enumerate(extra_texts)
    ]
    benchmark_texts = [None, "", "X, Y!", first_text[:300], first_text[:300]]
    rows_by_table["benchmark"] += [
        {"item_id": 1000 + i, "text": text} for i, text in enumerate(benchmark_texts)
    ]
    html_texts = [
        *EDGE_CASE_TEXTS,
        None,
        "é" * 500,
        "é" * 500,
        "é" * 500,
        "b" * 999,
        "b" * 999,
    ]
    rows_by_table["pages"] += [
        {"page_id": 10_000 + i, "html": text} for i, text in enumerate(html_texts)
    ]
    for name in TABLES:
        schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows_by_table[name], schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in TABLES:
        schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)

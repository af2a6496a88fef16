import random
from pathlib import Path

import corpus_pipeline
from batchgate.llm.frames import checkpoint_table
from batchgate.runtime.workspace import get_shared_root
from tests.llm.corpus import generate_random_text, with_conflicting_columns
from tests.support import rows, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    original = generate_random_text(rng, 300)
    footer = generate_random_text(rng, 12)
    question = generate_random_text(rng, 15)
    texts = {
        1: f"{original}\n{footer}",
        2: f"{generate_random_text(rng, 60_000)}\n{footer}!",
        3: f"{original}\n{footer}",
        4: f"{original} with a few more words",
        5: f"{generate_random_text(rng, 40)} {question}",
        6: None,
        7: "",
        8: "1234 5678",
        9: "ไทย",
        None: generate_random_text(rng, 30),
    }
    input_rows = [
        (n, text, "xx" if n in (1, 2) else None, None, len(text or ""))
        for n, text in texts.items()
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, [*input_rows, input_rows[0]])
    docs = with_conflicting_columns(docs, "score", "kept", "n_lines", "contaminated")
    table(spark, "item_id long, text string", [(1, question)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    input_dtypes, remaining_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_table(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_dtypes
        remaining_ids[name] = sorted(row.doc_id or 0 for row in docs.collect())
    assert remaining_ids == {
        "language_id": [0, 1, 1, 2, 3, 4, 5],
        "line_dedup": [0, 1, 1, 2, 4, 5],
        "near_dedup": [0, 1, 2, 5],
        "decontamination": [0, 1, 2],
    }
    second_doc = docs.filter("doc_id = 2").first()
    assert (second_doc.text, second_doc.n_chars) == (
        texts[2].split("\n")[0],
        texts[2].index("\n"),
    )
    encoded_df = corpus_pipeline.encode_tokens(spark, docs, str(tmp_path))
    assert (
        rows(encoded_df.selectExpr("lang", "score", "lossless", "n_tokens > 0"))
        == [("xx", "mine", True, True)] * 3
    )


def test_drops_near_duplicate_even_after_line_dedup_removes_shared_lines(
    spark, tmp_path
):
    rng = random.Random(1)
    lines = [generate_random_text(rng, 20) for _ in range(40)]
    near_duplicate = [*lines[:38], generate_random_text(rng, 20)]
    partial_overlap = [*lines[:5], *(generate_random_text(rng, 20) for _ in range(30))]
    texts = ["\n".join(parts) for parts in (lines, near_duplicate, partial_overlap)]
    docs = table(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    line_deduped_df = checkpoint_table(
        corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path)), "lines"
    )
    assert rows(line_deduped_df, "doc_id", "text")[1] == (1, near_duplicate[-1])
    assert rows(
        corpus_pipeline.keep_one_of_each_group(spark, line_deduped_df, str(tmp_path)),
        "doc_id",
    ) == [(0,), (2,)]


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [{"doc_id": 1, "text": "words"}, {"doc_id": 2, "text": "123"}, {"doc_id": 3}],
    )
    assert rows(corpus_pipeline.keep_known_languages(spark, docs, ""), "doc_id") == [
        (1,)
    ]


def test_retains_most_documents_and_cleans_up_intermediate_tables(spark, odd_corpus):
    shared_root = Path(get_shared_root(spark).removeprefix("file:"))
    paths_before = set(shared_root.iterdir())
    encoded = corpus_pipeline.run(spark, odd_corpus).collect()
    assert 150 <= len(encoded) == len({row.doc_id for row in encoded}) <= 210 and all(
        row.lossless for row in encoded
    )
    assert sorted(
        path.name.split("-")[0] for path in set(shared_root.iterdir()) - paths_before
    ) == ["benchmark", "corpus"]


def test_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0

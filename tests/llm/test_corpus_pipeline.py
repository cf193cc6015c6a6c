from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.support import (
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_quality import generate_corrupted_text

DOCS_SCHEMA = "doc_id long, text string, source string, n_chars long"

EMPTY_TEXT_ROWS = [(1, None, None, None), (2, "", None, 0)]
NON_EMPTY_TEXT_ROWS = [
    (None, generate_text(1, 150), "web", None),
    (3, generate_text(3, 20_000), "web", None),
    (3, generate_text(4, 150), "web", None),
]
EDGE_CASE_ROWS = [*EMPTY_TEXT_ROWS, *NON_EMPTY_TEXT_ROWS, NON_EMPTY_TEXT_ROWS[-1]]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    """Write a corpus with no documents, plus labels and benchmark items that flag none of the edge-case rows."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": with_conflicting_columns(table(spark, DOCS_SCHEMA, [])),
        "labels": table(
            spark, "doc_id long, quality int", [(None, 0), (3, None), (1, 0), (2, 0)]
        ),
        "benchmark": table(
            spark,
            "item_id long, text string",
            [(None, None), (1, ""), (2, "nowhere quoted")],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_cleaning_stage_preserves_clean_edge_case_rows(
    spark, empty_corpus, name, stage
):
    docs_df = with_conflicting_columns(table(spark, DOCS_SCHEMA, EDGE_CASE_ROWS))
    expected_df = docs_df.distinct() if name == "near_duplicates" else docs_df
    cleaned_df = stage(spark, docs_df, empty_corpus)
    assert cleaned_df.dtypes == docs_df.dtypes and Counter(
        cleaned_df.collect()
    ) == Counter(expected_df.collect())


def test_mix_includes_all_edge_case_rows_with_non_empty_text(spark, empty_corpus):
    docs_df = with_conflicting_columns(table(spark, DOCS_SCHEMA, EDGE_CASE_ROWS))
    mixed_df = corpus_pipeline.mix(spark, docs_df, empty_corpus)
    assert mixed_df.columns == [*docs_df.columns, "copy"] and {
        row[:4] for row in mixed_df.collect()
    } == set(NON_EMPTY_TEXT_ROWS)


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_pipeline_removes_injected_defects_and_preserves_clean_documents(
    spark, tmp_path
):
    passage = generate_text(200, 90)
    benchmark_text = generate_text(201, 20)
    unique_text = generate_text(202, 100)
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(30)} | {
        30: f"{generate_text(30, 100)} ({passage})"
    }
    dirty_texts = {
        **{doc_id: generate_corrupted_text(doc_id) for doc_id in range(40, 60)},
        60: clean_texts[0],
        61: replace_random_words(clean_texts[1], 1, 0),
        62: f"{unique_text} [{passage}]",
        63: f"{generate_text(63, 100)} {benchmark_text}",
        64: None,
        65: "",
    }
    rows = [
        (doc_id, text, None if doc_id % 3 else "web")
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    docs_df = table(spark, "doc_id long, text string, source string", [*rows, rows[2]])
    docs_df = docs_df.withColumn("n_chars", length("text"))
    labels_df = table(
        spark,
        "doc_id long, quality int",
        [(doc_id, int(doc_id < 40)) for doc_id in range(10, 55)],
    )
    benchmark_df = table(spark, "item_id long, text string", [(1, benchmark_text)])
    for name, df in {
        "documents": with_conflicting_columns(docs_df),
        "labels": labels_df,
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    mixed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = clean_texts | {62: f"{unique_text} []"}
    assert {row.doc_id: row.text for row in mixed_rows} == expected
    assert all(
        row.n_chars == len(row.text) and row.spans == "mine" for row in mixed_rows
    )
    n_words = sum(len(text.split()) for text in expected.values())
    assert abs(sum(len(row.text.split()) for row in mixed_rows) - 1.5 * n_words) <= 150

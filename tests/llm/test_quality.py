import numpy as np
import pytest

from cdcmart.llm.quality import (
    filter_by_quality,
    quality_scores,
    score_quality,
    train_quality_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text, table

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed: int, n_words: int = 150) -> str:
    """Generate intentionally corrupted text for use as a low-quality test example."""
    return generate_text(seed, n_words).replace(" ", "$$$ | ")


def test_predicts_held_out_labels(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    labels_df = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out_rows = (
        quality_scores(spark, source_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.predicted for row in held_out_rows if row.quality == 1]) > 0.97
    assert np.mean([row.predicted for row in held_out_rows if row.quality == 0]) < 0.2
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out_rows]) < 0.03


def test_trains_on_bounded_sample_with_edge_cases_and_scores_full_text(spark):
    texts = [
        generate_text(seed, 150) if seed % 2 else generate_corrupted_text(seed)
        for seed in range(80)
    ] + EDGE_CASE_TEXTS
    labels = [(doc_id, doc_id % 2) for doc_id in range(83)] * 2 + [
        (None, 1),
        (3, None),
        (4, 7),
        (999, 0),
    ]
    train_df = make_documents(spark, enumerate(texts))
    model = train_quality_model(
        train_df, table(spark, LABELS_SCHEMA, labels), max_rows=30, max_bytes=25_000
    )

    assert all(
        0 <= row.score <= 1
        for row in score_quality(
            make_documents(spark, enumerate(EDGE_CASE_TEXTS)), model
        ).collect()
    )
    high_quality_rows = [(None, generate_text(100, 150))] * 2 + [
        (1, generate_text(101, 20_000))
    ]
    docs_df = make_documents(
        spark,
        [
            *high_quality_rows,
            (2, generate_corrupted_text(102)),
            (3, generate_text(103, 1500) + generate_corrupted_text(104, 20_000)),
        ],
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and [row[:2] for row in filtered_df.collect()] == high_quality_rows
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents(spark, [(0, "one text"), (1, "another"), (2, None)])
    rows = score_quality(
        docs_df, train_quality_model(docs_df, table(spark, LABELS_SCHEMA, labels))
    ).collect()
    assert [(row.score, row.predicted) for row in rows] == [
        (pytest.approx(score), 1)
    ] * 3


def test_handles_one_example_per_class_and_empty_input(spark):
    docs_df = make_documents(
        spark, [(0, generate_corrupted_text(0)), (1, generate_text(1, 150))]
    )
    labels_df = table(spark, LABELS_SCHEMA, [(0, 0), (1, 1)])
    assert [
        row.predicted
        for row in score_quality(
            docs_df, train_quality_model(docs_df, labels_df)
        ).collect()
    ] == [0, 1]
    empty_df = make_documents(spark, [])
    assert (
        score_quality(empty_df, train_quality_model(empty_df, labels_df)).collect()
        == []
    )


def test_training_sample_keeps_one_text_per_doc_id(spark):
    docs_df = make_documents(
        spark, [(1, generate_text(seed, 20)) for seed in range(500)]
    )
    model = train_quality_model(
        docs_df, table(spark, "doc_id long, quality int", [(1, 1)])
    )
    assert model.scores([b"any text"]).to_pylist() == pytest.approx([2 / 3])

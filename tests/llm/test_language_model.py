import math
import shutil
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import SparkFiles

from cdcmart.llm import hash_arrays
from cdcmart.llm.language_model import (
    FALLBACK_DISCOUNTS,
    document_perplexities,
    estimate_discounts,
    load_language_model,
    score_documents,
    train_language_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = ["begin"] * (order - 1) + (text or "").encode().lower().split() + ["end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
        for n in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = estimate_discounts(
                *(counts_of_counts[count] for count in (1, 2, 3, 4))
            )
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.following[()]) + 1)
        counts = self.following[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        lower_order_prob = self.probability(ngram[1:])
        if not counts:
            return lower_order_prob
        count, discount_mass = counts.get(ngram[-1], 0), sum(
            discounts[min(count, 3)] for count in counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(counts.values())

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability(ngram)) for ngram in ngrams(text, self.order)
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model_across_many_shards(spark, order):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 30, 80, 40) for seed in range(40)),
        generate_text(50, 20_000, 60),
    ]
    texts = [
        *train_texts[:12],
        *(generate_text(seed, 50, 90) for seed in range(100, 110)),
        "KA Lo unseen words",
    ]
    model = train_language_model(
        make_documents(spark, [(None, text) for text in train_texts]),
        order,
        entries_per_shard=2000,
    )
    rows = sorted(
        score_documents(make_documents(spark, enumerate(texts)), model).collect()
    )
    reference_model = ReferenceNgramModel(train_texts, order)
    assert [row.score for row in rows] == pytest.approx(
        [reference_model.score(text) for text in texts], rel=1e-6
    )
    assert [row.perplexity for row in rows] == pytest.approx(
        [10 ** (-row.score / row.n_tokens) for row in rows]
    )


def test_saved_model_loads_after_move_to_unmounted_directory(
    spark, tmp_path, monkeypatch
):
    model_dir, moved_dir, executor_dir = (
        tmp_path / name for name in ("trained", "moved", "executor")
    )
    with pytest.raises(FileNotFoundError):
        load_language_model(spark, str(model_dir))
    texts = [generate_text(seed, 200, 40) for seed in range(5)]
    model = train_language_model(
        make_documents(spark, enumerate(texts)),
        2,
        str(model_dir),
        entries_per_shard=300,
    )
    assert load_language_model(spark, str(model_dir)) == model

    shutil.move(model_dir, moved_dir)
    monkeypatch.setattr(
        hash_arrays, "_is_mounted", lambda uri: not uri.startswith("file:")
    )
    monkeypatch.setattr(SparkFiles, "getRootDirectory", lambda: str(executor_dir))
    scores = (
        load_language_model(spark, str(moved_dir))
        .score_texts([text.encode() for text in texts])
        .field("score")
    )
    assert scores.to_pylist() == pytest.approx(
        list(map(ReferenceNgramModel(texts, 2).score, texts)), rel=1e-6
    )
    assert (
        len(list(executor_dir.glob("*/*")))
        == len(list(moved_dir.glob("order-*/*.bin")))
        > 2
    )


def test_reference_model_probabilities_sum_to_one_per_context():
    model = ReferenceNgramModel([generate_text(seed, 200, 40) for seed in range(10)], 3)
    words = [*model.following[()], b"unseen"]
    for context in [
        ("begin", "begin"),
        (b"lo", b"mi"),
        (b"unseen", b"lo"),
        (b"lo", b"unseen"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in words
        ) == pytest.approx(1)


def test_discounts_use_counts_of_counts_or_fallback():
    assert estimate_discounts(60, 20, 10, 5) == pytest.approx((0, 0.6, 1.1, 1.8))
    assert (
        estimate_discounts(60, 0, 10, 5)
        == estimate_discounts(60, 1, 50, 5)
        == FALLBACK_DISCOUNTS
    )


def test_report_uses_counts_from_training_fold_only(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").collect()
    tokens_by_doc = {row.doc_id: ngrams(row.text, 1) for row in docs}
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    rows = document_perplexities(spark, source_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(tokens_by_doc)
    for row in rows:
        token_counts = np.array(
            [train_counts[token] for token in tokens_by_doc[row.doc_id]]
        )
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            (token_counts > 0).sum(),
            train_counts.total(),
        )
        assert row.base_score == pytest.approx(
            np.log10(
                (token_counts + 1) / (train_counts.total() + len(train_counts) + 1)
            ).sum()
        )


def test_model_trained_on_empty_input_treats_all_tokens_as_unknown(spark):
    model = train_language_model(make_documents(spark, []))
    assert score_documents(make_documents(spark, []), model).collect() == []
    row = score_documents(make_documents(spark, [(1, "two words")]), model).first()
    assert (row.n_tokens, row.n_known, row.score, row.perplexity) == (3, 0, 0, 1)

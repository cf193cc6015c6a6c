import hashlib
import re

import numpy as np
import pytest

from cdcmart.llm.decontamination import (
    NgramIndex,
    benchmark_contamination,
    decontaminate,
    find_contamination,
)
from cdcmart.llm.texts import TokenizedTexts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

LONG = generate_text(1, 30)
OTHER = generate_text(2, 14)
BENCHMARK_ITEMS = [
    (10, LONG),
    (9, OTHER),
    (9, OTHER),
    (2, LONG[40:]),
    (3, "Short item!"),
    (4, "..."),
    (5, None),
    (None, "no id"),
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(table(spark, "item_id long, text string", items))


def brute_force(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + width]) in ngrams
        ):
            matched_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("max_broadcast_text", [10_000, 260])
def test_contamination_matches_brute_force_with_single_broadcast_or_blocks(
    spark, max_broadcast_text
):
    nine_words = " ".join(LONG.split()[:9])
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(3, 20_000)} {LONG} and {OTHER}",
        LONG.replace(" ", ",\n").replace("k", "K") + " " + OTHER,
        nine_words,
        LONG[len(nine_words) :],
        "short",
        "item, a SHORT-item; no id",
    ]
    contamination_df = find_contamination(
        make_documents(spark, enumerate(texts)),
        make_benchmark(spark),
        10,
        max_broadcast_text,
    )
    expected = [brute_force(text, BENCHMARK_ITEMS) for text in texts]
    assert [
        (row.n_words, row.n_hit, row.item_ids)
        for row in sorted(contamination_df.collect())
    ] == expected


def test_many_disjoint_matches_produce_one_span_each(spark):
    n = 100_000
    row = find_contamination(
        make_documents(spark, [(1, "yes no " * n)]), make_benchmark(spark, [(1, "Yes")])
    ).first()
    assert (row.n_words, row.n_hit) == (2 * n, n)
    assert row.spans == [(7 * i, 7 * i + 3) for i in range(n)]


def test_scan_handles_frequent_ngram_shared_by_all_items():
    n = 10_000
    instructions = "which of the following best answers the question given below"
    item_ids = [str(i) for i in range(n)]
    index = NgramIndex(
        item_ids, [f"{instructions} {item_id}".encode() for item_id in item_ids], 10
    )
    contaminated, clean = index.scan(
        [f"{instructions} x ".encode() * n, b"clean"]
    ).to_pylist()
    assert (
        len(contaminated["runs"]),
        sorted(contaminated["item_ids"]),
        clean["item_ids"],
    ) == (n, sorted(item_ids), [])


def test_hash_collision_does_not_cause_false_positive(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts,
        "hashes",
        lambda tokenized: np.ones(len(tokenized.starts), np.uint64),
    )
    matches = NgramIndex(["1"], [b"alpha beta"], 2).scan(
        [b"gamma delta", b"gamma alpha beta"]
    )
    assert matches.field("item_ids").to_pylist() == [[], ["1"]]


def test_removes_contaminated_spans_or_documents_and_preserves_clean_rows(spark):
    clean_rows = [(1, None), (2, ""), (3, "clean"), (3, "clean")]
    docs_df = make_documents(
        spark, [*clean_rows, (4, f"é before {OTHER} after"), (5, f" {OTHER} ")]
    )
    assert (
        sorted(
            row[:2] for row in decontaminate(docs_df, make_benchmark(spark)).collect()
        )
        == clean_rows
    )
    cleaned_df = decontaminate(docs_df, make_benchmark(spark), remove="spans")
    assert cleaned_df.dtypes == docs_df.dtypes
    assert sorted(row[:2] for row in cleaned_df.collect()) == [
        *clean_rows,
        (4, "é before  after"),
    ]


def test_handles_empty_documents_or_benchmark_table(spark):
    assert (
        decontaminate(make_documents(spark, []), make_benchmark(spark)).collect() == []
    )
    docs_df = make_documents(spark, [(None, LONG)])
    assert (
        decontaminate(docs_df, make_benchmark(spark, [])).collect() == docs_df.collect()
    )


def test_report_matches_brute_force_on_sample_data(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    items = spark.read.parquet(f"{source_dir}/benchmark.parquet").collect()
    expected = []
    for row in spark.read.parquet(f"{source_dir}/documents.parquet").collect():
        n_words, n_hit, item_ids = brute_force(row.text, items)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append((row.doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    assert any(row[-1] for row in expected)
    assert sorted(benchmark_contamination(spark, source_dir).collect()) == sorted(
        expected
    )

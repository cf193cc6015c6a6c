import hashlib
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cdcmart.llm.repeats import remove_repeats, repeated_passages, find_repeated_spans
from cdcmart.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
)


def brute_force_spans(
    texts: list[str | None], length: int, keep_first: bool
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[offset : offset + length]
        for data in encoded
        for offset in range(len(data) - length + 1)
    )
    seen, spans = set(), []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            window = data[offset : offset + length]
            if window in seen if keep_first else counts[window] > 1:
                repeat_mask[offset : offset + length] = b"x" * length
            seen.add(window)
        spans.append([match.span() for match in re.finditer(b"x+", repeat_mask)])
    return spans


def make_corpus() -> list[str | None]:
    passage = generate_text(1, 90)
    original = generate_text(2, 400)
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, seed % 50)} {passage} {generate_text(-seed - 999, 40)}"
            for seed in range(100, 140)
        ),
        *[original] * 3,
        *(replace_random_words(original, 4, seed) for seed in range(5)),
        *(
            f"{delimiter}{'q' * 199}{'r' * size}{delimiter}"
            for size, delimiters in ((200, "<>"), (201, "()"))
            for delimiter in delimiters
        ),
        generate_text(3, 80) * 3,
        "ab" * 9000,
        generate_text(4, 20_000) + original[:700],
    ]


@given(st.text("ab", min_size=1, max_size=60), st.integers(1, 12))
@settings(deadline=None)
def test_longest_previous_factors_match_brute_force(text, depth):
    data = (text + "#" * depth).encode()
    suffix_array, lcp = sort_suffixes(data, np.arange(len(text)), depth)
    prefixes = [data[i : i + depth] for i in range(len(text))]
    assert [prefixes[i] for i in suffix_array] == sorted(prefixes)
    expected = [
        max(
            (len(commonprefix([prefixes[i], previous])) for previous in prefixes[:i]),
            default=0,
        )
        for i in suffix_array
    ]
    assert longest_previous_factors(suffix_array, lcp).tolist() == expected


@pytest.mark.parametrize("keep_first, length", [(True, 400), (False, 40)])
def test_spans_match_brute_force_when_skewed_anchors_are_split(
    spark, keep_first, length
):
    texts = make_corpus()
    docs_df = make_documents(spark, reversed(list(enumerate(texts))))
    rows = sorted(
        find_repeated_spans(
            docs_df, length, keep_first, max_sort_bytes=100 * length
        ).collect()
    )
    assert [list(map(tuple, row.spans)) for row in rows] == brute_force_spans(
        texts, length, keep_first
    )
    assert {row.start for row in rows} == {"mine"}


def test_report_matches_brute_force(spark, tmp_path):
    texts = make_corpus()
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = []
    for doc_id, (text, spans) in enumerate(
        zip(texts, brute_force_spans(texts, 400, keep_first=False))
    ):
        data = deduplicated = (text or "").encode()
        for start, end in reversed(spans):
            deduplicated = deduplicated[:start] + deduplicated[end:]
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert sorted(repeated_passages(spark, str(tmp_path)).collect()) == expected


def test_remove_repeats_preserves_first_occurrence_utf8_boundaries_and_schema(spark):
    passage = "0123456789abcdefghij"
    rows = [
        (1, f"{passage}é"),
        (1, f"{passage}é"),
        (2, f"x{passage}èy"),
        (3, f" {passage}\n"),
        (None, f"-{passage}+"),
    ]
    docs_df = make_documents(spark, [*rows, (4, None), (5, "")]).withColumn(
        "n_chars", F.length("text")
    )
    deduplicated_df = remove_repeats(docs_df, min_length=20)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(1, f"{passage}é", 21)] * 2 + [
        (2, "xy", 2),
        (None, "-+", 2),
        (4, None, None),
        (5, "", 0),
    ]
    assert Counter(
        map(tuple, deduplicated_df.select("doc_id", "text", "n_chars").collect())
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []

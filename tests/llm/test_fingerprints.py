from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from cdcmart.llm.fingerprints import fingerprint_documents, fingerprint_similarity
from cdcmart.llm.texts import byte_window_hashes, hash_family, mix64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
)


def brute_force_fingerprint(text: str, k: int, tuple_size: int, slots: int) -> bytes:
    kmers = byte_window_hashes(text.encode(), k)
    occurrences = Counter()
    indexed_kmers = []
    for kmer in kmers.tolist():
        indexed_kmers.append((kmer + occurrences[kmer]) % 2**64)
        occurrences[kmer] += 1
    hashes = (mix64(np.array(indexed_kmers, np.uint64)) >> 32).tolist()
    fingerprint = b""
    for multiplier in hash_family(slots, 0).tolist():
        digest = np.zeros(1, np.uint64)
        for position in sorted(
            sorted(range(len(hashes)), key=lambda i: hashes[i] * multiplier % 2**32)[
                :tuple_size
            ]
        ):
            digest = mix64(digest + kmers[position])
        fingerprint += digest.astype(">u4").tobytes()
    return fingerprint


def similarity_to_first(spark, texts: list[str | None]) -> list[float]:
    fingerprints_df = fingerprint_documents(make_documents(spark, enumerate(texts)))
    first_fingerprint = lit(fingerprints_df.filter("doc_id = 0").first().fingerprint)
    return [
        row[1]
        for row in sorted(
            fingerprints_df.select(
                "doc_id", fingerprint_similarity("fingerprint", first_fingerprint)
            ).collect()
        )
    ]


def test_fingerprints_match_brute_force(spark):
    texts = [
        "abcdefg",
        "ab" * 200,
        generate_text(1, 50) * 3,
        "é😀" * 9,
        generate_text(2, 12_000),
    ]
    rows = sorted(
        fingerprint_documents(
            make_documents(spark, enumerate(texts)), k=5, tuple_size=3, slots=8
        ).collect()
    )
    assert [row.fingerprint for row in rows] == [
        brute_force_fingerprint(text, 5, 3, 8) for text in texts
    ]


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    head = generate_text(1, 300)
    tail = generate_text(2, 300)
    text = f"{head} {tail}"
    candidates = [
        text,
        replace_random_words(text, 10, 0),
        replace_random_words(text, 100, 0),
        generate_text(3, 600),
        f"{tail} {head}",
        f"{text} {text}",
    ]
    _, identical, few_edits, many_edits, unrelated, reordered, repeated = (
        similarity_to_first(spark, [text, *candidates])
    )
    assert 1 == identical > few_edits > many_edits > unrelated
    assert 0.3 < reordered < 0.7 and 0.1 < repeated < 0.45


def test_null_text_is_similar_only_to_empty_text(spark):
    assert similarity_to_first(spark, EDGE_CASE_TEXTS) == [1, 1, 0, 0, 0, 0]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    first, second = fingerprint_documents(
        make_documents(spark, [(None, generate_text(1, 9))] * 2)
    ).collect()
    assert first == second and first.row == "mine"
    assert fingerprint_documents(make_documents(spark, [])).collect() == []

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from cdcmart.llm.token_counts import (
    WORD_START,
    count_tokens,
    document_token_counts,
    read_pieces,
)
from cdcmart.llm.unigram_trie import BYTE_PENALTY, Trie, Vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_text

PIECES = {
    "▁": -3.0,
    "▁ka": -2.0,
    "ka": -2.5,
    "lo": -2.0,
    "kalo": -4.0,
    "mi": -3.0,
    "é": -4.0,
    "aa": -5.0,
}


def brute_force_count(word: str, pieces: dict[str, float]) -> int:
    scores = {
        bytes([value]): min(pieces.values(), default=0) - BYTE_PENALTY
        for value in range(256)
    }
    scores |= {piece.encode(): score for piece, score in pieces.items()}
    data, best = word.encode(), [(0.0, 0)]
    for end in range(1, len(data) + 1):
        starts = [
            start for start in range(max(0, end - 12), end) if data[start:end] in scores
        ]
        best.append(
            min(
                (best[start][0] - scores[data[start:end]], best[start][1] + 1)
                for start in starts
            )
        )
    return best[-1][1]


@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-6, -1).map(float)
    ),
    st.lists(st.text("abé\0", min_size=1, max_size=10), min_size=1, unique=True),
)
@settings(deadline=None)
def test_batched_token_counts_match_per_word_brute_force(pieces, words):
    counts = Vocabulary(pieces).count_tokens(pa.array(words))
    assert counts.tolist() == [brute_force_count(word, pieces) for word in words]


def test_trie_has_one_node_per_distinct_prefix():
    trie = Trie(pa.array(["tea", "ten", "te", "a"]))
    assert (bytes(trie.label[1:]), trie.parent[1:].tolist()) == (
        b"atean",
        [0, 0, 2, 3, 3],
    )
    assert trie.terminals.tolist() == [4, 5, 3, 1]


def test_counts_document_tokens_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " kalo  mi ",
        *[generate_text(1, 50)] * 2,
        generate_text(2, 2000),
    ]
    rows = count_tokens(
        make_documents(spark, [(None, text) for text in texts]), PIECES
    ).collect()
    words_per_doc = [text.split(" ") if text else [] for text in texts]
    expected = [
        (
            len(words),
            sum(brute_force_count(WORD_START + word, PIECES) for word in words),
        )
        for words in words_per_doc
    ]
    assert [(row.n_pretokens, row.n_tokens) for row in rows] == expected


def test_empty_input_and_null_text_have_no_tokens(spark):
    assert count_tokens(make_documents(spark, []), PIECES).collect() == []
    assert (
        count_tokens(make_documents(spark, [(1, None)]), PIECES).first().n_tokens == 0
    )


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_counts_match_reference_unigram_tokenizer_on_sample_data(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    pieces = read_pieces()
    fallbacks = dict.fromkeys(
        ["<unk>", *(f"<0x{value:02X}>" for value in range(256))], min(pieces.values())
    )
    model = Unigram(list((fallbacks | pieces).items()), unk_id=0, byte_fallback=True)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").collect()
    expected = {
        row.doc_id: sum(
            len(model.tokenize(WORD_START + word)) for word in row.text.split(" ")
        )
        for row in docs
    }
    assert {
        row.doc_id: row.n_tokens
        for row in document_token_counts(spark, source_dir).collect()
    } == expected

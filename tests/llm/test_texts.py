import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cdcmart.llm.texts import (
    ALPHANUMERIC,
    NON_SPACE,
    TokenizedTexts,
    byte_window_hashes,
    unique_with_inverse,
    iter_utf8_chunks,
)

TEXTS = st.lists(
    st.lists(
        st.sampled_from(["a", "B", "é", " ", "\n", ".", "\0", "x" * 15]), max_size=20
    ).map("".join)
)


def assert_hashes_one_to_one(values: list, hashes: np.ndarray) -> None:
    assert len(values) == len(hashes)
    assert (
        len(set(values))
        == len(set(hashes.tolist()))
        == len(set(zip(values, hashes.tolist())))
    )


@given(
    TEXTS,
    st.sampled_from([(NON_SPACE, rb"\S+"), (ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+")]),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_words_and_ngrams_match_regex_tokenization(texts, alphabet_and_pattern, n):
    alphabet, pattern = alphabet_and_pattern
    tokenized = TokenizedTexts([text.encode() for text in texts], alphabet)
    expected = [re.findall(pattern, text.encode().lower()) for text in texts]
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert_hashes_one_to_one(
        [word for words in expected for word in words], tokenized.hashes()
    )
    ngrams = [
        tuple(words[i : i + n])
        for words in expected
        if words
        for i in range(max(len(words) - n + 1, 1))
    ]
    assert_hashes_one_to_one(ngrams, tokenized.ngrams(n)[0])


@given(st.text("ab\0", min_size=40, max_size=90), st.integers(1, 40))
@settings(deadline=None)
def test_byte_window_hashes_are_one_to_one(text, width):
    windows = [text[i : i + width] for i in range(len(text) - width + 1)]
    assert_hashes_one_to_one(windows, byte_window_hashes(text.encode(), width))


@given(st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1)))
@settings(deadline=None)
def test_unique_with_inverse_sorts_hashes_differing_only_in_low_bits(values):
    unique, inverse = unique_with_inverse(np.array(values, np.uint64))
    assert (unique.tolist(), unique[inverse].tolist()) == (sorted(set(values)), values)


def test_chunks_preserve_text_boundaries_and_order():
    chunks = iter_utf8_chunks(
        pa.array(["skipped", "abc", None, "é" * 9, "", "z"])[1:], chunk_bytes=4
    )
    assert list(chunks) == [[b"abc", b"", "é".encode() * 9], [b"", b"z"]]

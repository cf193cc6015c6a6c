"""Per-document token counts using a unigram vocabulary."""

import math
import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from cdcmart.llm.frames import read_table, make_text_udf, unwrap_rows, wrap_rows
from cdcmart.llm.texts import counts_to_offsets
from cdcmart.llm.unigram_trie import Vocabulary

# Default vocabulary file, relative to the directory in the TOKENIZER_DIR environment variable.
DEFAULT_VOCABULARY = "piece_bpe_32k.model"

# SentencePiece's marker for the space before a word.
WORD_START = "▁"

_CHUNK_BYTES = 1 << 22


def read_pieces(path: str | None = None) -> dict[str, float]:
    """Load the pieces of a SentencePiece model and their log probabilities, excluding special pieces.

    Unigram models store log probabilities. BPE models only store ranks, so their pieces are assigned a Zipf
    distribution by id. The resulting unigram token counts approximate the BPE counts but do not match exactly.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in piece_ids]
    if all(score.is_integer() for score in scores):
        harmonic_sum = sum(1 / rank for rank in range(1, len(piece_ids) + 1))
        scores = [
            -math.log(rank * harmonic_sum) for rank in range(1, len(piece_ids) + 1)
        ]
    return dict(zip(model.id_to_piece(piece_ids), scores))


def count_tokens(docs_df: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Add or replace the `n_pretokens` and `n_tokens` columns, using the log probabilities in `pieces`.

    Text is split on every space, and each part is prefixed with `WORD_START` to form a pre-token. Each task builds
    a trie of the distinct pre-tokens in a few megabytes of text and segments each prefix once. There is no shuffle,
    so frequent words cause no skew. Out-of-vocabulary characters fall back to one token per byte.

    Null and empty texts have zero tokens. Rows are counted independently, so duplicate rows, null ids and
    empty input pass through.
    """
    vocabulary = docs_df.sparkSession.sparkContext.broadcast(Vocabulary(pieces))
    counts = make_text_udf(
        partial(_count_tokens_batch, vocabulary),
        "n_pretokens long, n_tokens long",
        _CHUNK_BYTES,
    )("text")
    wrapped_df = wrap_rows(docs_df, counts.alias("counts"))
    return unwrap_rows(
        wrapped_df, n_pretokens="counts.n_pretokens", n_tokens="counts.n_tokens"
    )


def document_token_counts(
    spark: SparkSession, source_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return the pre-token and token counts for each document."""
    counts_df = count_tokens(
        read_table(spark, source_dir, "documents"), read_pieces(vocabulary_path)
    )
    return counts_df.select("doc_id", "n_pretokens", "n_tokens")


def _count_tokens_batch(vocabulary: Broadcast, texts: list[bytes]) -> pa.Array:
    word_lists = pc.split_pattern(
        pa.array([text or None for text in texts], pa.binary()), " "
    )
    n_pretokens = (
        pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    )
    n_tokens = n_pretokens
    if n_pretokens.any():
        words = word_lists.flatten().dictionary_encode()
        pretokens = pc.binary_join_element_wise(
            WORD_START.encode(), words.dictionary, b""
        )
        token_offsets = counts_to_offsets(
            vocabulary.value.count_tokens(pretokens)[words.indices.to_numpy()]
        )
        n_tokens = np.diff(token_offsets[counts_to_offsets(n_pretokens)])
    return pa.StructArray.from_arrays(
        [n_pretokens, n_tokens], ["n_pretokens", "n_tokens"]
    )

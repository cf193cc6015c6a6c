"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), without pruning.

Training makes one pass over the corpus per order, from highest to lowest. Each pass aggregates n-grams by hash into
sorted arrays and looks up the next higher order in the previous pass's output. Each occurrence of a higher-order
n-gram with count c is weighted by 1/c, so summing over occurrences counts distinct n-grams. This yields continuation
counts and context totals while shuffling only hashes, with no skew from frequent words or contexts.
"""

import json
import time
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from cdcmart.llm.frames import (
    in_fold,
    map_batches,
    read_table,
    steps,
    make_text_udf,
    unwrap_rows,
    wrap_rows,
)
from cdcmart.llm.hash_arrays import (
    ENTRIES_PER_SHARD,
    SUBTOTALS_SCHEMA,
    ShardedHashTable,
)
from cdcmart.llm.texts import (
    TokenizedTexts,
    mix64,
    counts_to_offsets,
    concat_ranges,
    iter_utf8_chunks,
    window_hashes,
)
from cdcmart.sinks.folder import Folder
from cdcmart.sinks.scratch import new_scratch_path

ORDER = 3

# Discounts for counts 0, 1, 2 and 3+, used when an order has too little data to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_BEGIN, _END = mix64(np.array([1, 2], np.uint64))
_CHUNK_BYTES = 1 << 22
_BYTES_PER_TOKEN = 6
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class NgramLevel:
    """N-gram statistics and discounts for a single order.

    Every n-gram stores its raw count. Below the highest order it also stores its continuation count, which replaces
    the raw count in its probability, and two context sums: the total count of its extensions and their total discount.
    """

    grams: ShardedHashTable
    discounts: tuple[float, ...]

    def look_up(
        self, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the raw count, adjusted count, discount and both context sums for each n-gram."""
        totals = self.grams.look_up(hashes)
        adjusted_counts = _get_adjusted_counts(totals)
        return (
            totals[0],
            adjusted_counts,
            np.take(self.discounts, adjusted_counts, mode="clip"),
            totals[2:],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: references to the n-gram tables, from unigrams up, and corpus-level statistics."""

    levels: tuple[NgramLevel, ...]
    n_tokens: int
    n_types: int
    empty_context: tuple[float, float]

    def score_texts(self, texts: list[bytes]) -> pa.Array:
        """Return the token count, in-vocabulary token count, unigram score and model score for each text."""
        tokens = _TokenBatch(texts, len(self.levels))
        probs = np.full(len(tokens.predicted), 1 / (self.n_types + 1))
        context_total, discount_mass = self.empty_context
        for order, level in enumerate(self.levels, 1):
            counts, adjusted_counts, discounts, context_sums = level.look_up(
                tokens.ngrams(order)
            )
            np.divide(
                adjusted_counts - discounts + discount_mass * probs,
                context_total,
                out=probs,
                where=context_total > 0,
            )
            if order == 1:
                unigram_counts = counts
            if order < len(self.levels):
                context_total, discount_mass = np.roll(context_sums, 1, axis=1)
        unigram_probs = (unigram_counts + 1) / (self.n_tokens + self.n_types + 1)
        sums = [
            tokens.sum_by_text(values)
            for values in (
                1,
                unigram_counts > 0,
                np.log10(unigram_probs),
                np.log10(probs),
            )
        ]
        return pa.StructArray.from_arrays(
            sums, ["n_tokens", "n_known", "base_score", "score"]
        )


def train_language_model(
    docs: DataFrame,
    order: int = ORDER,
    model_dir: str | None = None,
    entries_per_shard: int = ENTRIES_PER_SHARD,
) -> LanguageModel:
    """Train a model on all n-grams of `text` up to `order` and save it to `model_dir` or a new shared scratch path.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or empty text yields
    only the end token, and duplicate rows are all counted. An empty input gives a model that treats every token as
    unknown. Workers memory-map the arrays if the directory is mounted; on other file systems each executor fetches
    shards on first use. Use `load_language_model` to reload the model.
    """
    if order < 1:
        raise ValueError("order must be positive")
    spark = docs.sparkSession
    texts = docs.select("text")
    model_folder = Folder(spark, model_dir or new_scratch_path(spark, "language-model"))
    estimated_tokens = (
        texts.agg(F.sum(octet_length("text")) / _BYTES_PER_TOKEN).first()[0] or 0
    )
    shard_bits = int(estimated_tokens / entries_per_shard).bit_length()

    levels: list[NgramLevel] = []
    with steps(spark):
        for n in range(order, 0, -1):
            higher_level = levels[0] if levels else None
            grams = ShardedHashTable(
                f"{model_folder.uri()}/order-{n}-{uuid.uuid4().hex}",
                4 if higher_level else 1,
                shard_bits,
            )
            subtotals = map_batches(
                texts,
                partial(
                    _count_ngrams, order=order, n=n, grams=grams, above=higher_level
                ),
                SUBTOTALS_SCHEMA,
            )
            n_tokens, adjusted_total, *counts_of_counts = grams.write(
                subtotals, _summarize_shard, 7
            )
            levels.insert(
                0, NgramLevel(grams, estimate_discounts(*counts_of_counts[:4]))
            )
    discount_mass = np.dot(
        np.take(levels[0].discounts, range(1, 6), mode="clip"), counts_of_counts
    )
    model = LanguageModel(
        tuple(levels), n_tokens, sum(counts_of_counts), (adjusted_total, discount_mass)
    )
    model_folder.create_document(f"models/{time.time_ns()}", json.dumps(asdict(model)))
    return model


def load_language_model(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load the latest fully trained model from `model_dir`. The directory may have been moved since training."""
    model_folder = Folder(spark, model_dir)
    if not (latest_version := model_folder.last_entry("models")):
        raise FileNotFoundError(f"no language model has been trained into {model_dir}")

    def load_level(grams: dict, discounts: list[float]) -> NgramLevel:
        table_name = grams["folder"].rpartition("/")[2]
        return NgramLevel(
            ShardedHashTable(
                **grams | {"folder": f"{model_folder.uri()}/{table_name}"}
            ),
            tuple(discounts),
        )

    metadata = json.loads(model_folder.read_document(f"models/{latest_version}"))
    levels = tuple(
        load_level(**level_metadata) for level_metadata in metadata["levels"]
    )
    return LanguageModel(
        levels,
        metadata["n_tokens"],
        metadata["n_types"],
        tuple(metadata["empty_context"]),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add language model scores for each row's full `text`, without a shuffle.

    `score` is the log10 probability of the text and `perplexity` is the per-token perplexity. `base_score` is the
    log10 probability under an add-one smoothed unigram model. `n_tokens` counts all tokens and `n_known` those seen
    in training. All out-of-vocabulary words map to one unknown token. Null or empty text yields only the end token.
    Existing columns are preserved unless they have one of these names.
    """
    scores = make_text_udf(model.score_texts, _SCORES_SCHEMA, _CHUNK_BYTES)("text")
    rows = wrap_rows(docs, scores.alias("scores"))
    score_columns = {
        name: f"scores.{name}" for name in rows.schema["scores"].dataType.names
    }
    return unwrap_rows(
        rows,
        **score_columns,
        perplexity=F.pow(10.0, -col("scores.score") / col("scores.n_tokens")),
    )


def estimate_discounts(*counts_of_counts: int) -> tuple[float, ...]:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        count
        - (count + 1) * scale * counts_of_counts[count] / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return (0.0, *discounts) if min(discounts) > 0 else FALLBACK_DISCOUNTS


def document_perplexities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a trigram model on six of seven folds, then score every document."""
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", "text", in_fold(2, 7).alias("held_out")
    )
    model = train_language_model(docs.filter(~col("held_out")))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scored = score_documents(docs, model)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


class _TokenBatch:
    """Token positions for a batch of texts. Each text has a context-only start position, then one per token."""

    def __init__(self, texts: list[bytes], order: int) -> None:
        words = TokenizedTexts(texts)
        word_offsets = counts_to_offsets(words.counts + order + 1)[:-1] + order
        self._padded = np.full(word_offsets[-1] + words.counts[-1] + 1, _BEGIN)
        self._padded[concat_ranges(word_offsets, words.counts)] = words.hashes()
        self._padded[word_offsets + words.counts] = _END
        self._places = concat_ranges(word_offsets - 1, words.counts + 2)
        self._first_places = counts_to_offsets(words.counts + 2)[:-1]
        self.predicted = np.ones(len(self._places), np.int64)
        self.predicted[self._first_places] = 0

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position."""
        return window_hashes(self._padded, n)[self._places - (n - 1)]

    def sum_by_text(self, values: np.ndarray | int) -> np.ndarray:
        """Sum per-position values for each text, excluding the context-only start position."""
        return np.add.reduceat(values * self.predicted, self._first_places)


def _count_ngrams(
    batch: pa.RecordBatch,
    order: int,
    n: int,
    grams: ShardedHashTable,
    above: NgramLevel | None,
) -> Iterator[pa.RecordBatch]:
    for texts in iter_utf8_chunks(batch[0], _CHUNK_BYTES):
        tokens = _TokenBatch(texts, order)
        increments = [tokens.predicted]
        if above:
            counts, adjusted_counts, discounts, _ = above.look_up(tokens.ngrams(n + 1))
            weights = tokens.predicted / np.maximum(counts, 1)
            increments += [
                weights,
                np.roll(weights * adjusted_counts, -1),
                np.roll(weights * discounts, -1),
            ]
        yield grams.subtotals(tokens.ngrams(n), increments)


def _get_adjusted_counts(totals: np.ndarray) -> np.ndarray:
    return np.rint(totals[0] if len(totals) == 1 else totals[1]).astype(np.int64)


def _summarize_shard(totals: np.ndarray) -> list[int]:
    """Return a shard's raw and adjusted count totals, and how many adjusted counts are 1, 2, 3, 4 and 5+."""
    adjusted_counts = _get_adjusted_counts(totals)
    return [
        int(totals[0].sum()),
        int(adjusted_counts.sum()),
        *np.bincount(np.minimum(adjusted_counts, 5), minlength=6)[1:].tolist(),
    ]

"""A compression-based quality classifier: good text compresses better with a dictionary of good text than of bad."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, min_by, xxhash64

from cdcmart.functions.columns import alias_columns
from cdcmart.llm.frames import (
    in_fold,
    read_table,
    make_text_udf,
    unwrap_rows,
    wrap_rows,
)

# Maximum rows and bytes per label in the training sample.
MAX_SAMPLE_ROWS = 2000
MAX_SAMPLE_BYTES = 1 << 22

_DICTIONARY_BYTES = 1 << 16
_COMPRESSION_LEVEL = 3
_FOLDS = 4

# Compress in blocks; otherwise back-references within a long text would outweigh the dictionary.
_BLOCK_BYTES = 1 << 10

# Smoothing term added to each length, so that a one-byte difference cannot dominate a very short text's score.
_LENGTH_OFFSET = 32
_L2_PENALTY = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """Zstandard dictionaries for bad and good text, with logistic regression weights to calibrate the scores."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Return an intercept and the good dictionary's per-byte savings over the bad one and the raw size, per text.

        The last feature separates text that compresses well with either dictionary from text that neither helps.
        """
        bad_sizes, good_sizes = (
            _compressed_sizes(texts, dictionary) for dictionary in self.dictionaries
        )
        raw_sizes = np.array([len(text) for text in texts])
        savings = [
            (baseline - good_sizes) / (raw_sizes + _LENGTH_OFFSET)
            for baseline in (bad_sizes, raw_sizes)
        ]
        return np.column_stack([np.ones(len(texts)), *savings])

    def scores(self, texts: list[bytes]) -> pa.Array:
        """Return the probability that each text is good."""
        return pa.array(_sigmoid(self.features(texts) @ self.weights))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    seed: int = 0,
) -> QualityModel:
    """Train a model on the `docs` whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Collects a seeded sample of at most `max_rows` complete texts and `max_bytes` per label. The dictionaries are
    trained on balanced amounts of good and bad text. Scores are calibrated with Platt scaling (Platt, 1999) on
    out-of-fold features.

    Other labels, null ids, and null or empty texts are ignored. Duplicate texts count once per label, and if an id
    has several different texts, one is sampled. Unless both labels are present, every text is scored with the
    smoothed fraction of good texts, which is 0.5 for an empty sample.
    """
    bad_texts, good_texts = _sample_training_texts(
        docs, labels, max_rows, max_bytes, seed
    )
    if not (bad_texts and good_texts):
        return QualityModel(
            (b"", b""),
            (float(np.log((len(good_texts) + 1) / (len(bad_texts) + 1))), 0.0, 0.0),
        )
    dict_size = min(
        _DICTIONARY_BYTES,
        *(sum(map(len, texts)) // 4 for texts in (bad_texts, good_texts))
    )
    out_of_fold_features = []
    for fold in range(_FOLDS):
        train_texts = (
            [text for i, text in enumerate(texts) if i % _FOLDS != fold] or texts
            for texts in (bad_texts, good_texts)
        )
        model = QualityModel(_train_dictionaries(*train_texts, dict_size))
        out_of_fold_features.append(
            [model.features(texts[fold::_FOLDS]) for texts in (bad_texts, good_texts)]
        )
    return QualityModel(
        _train_dictionaries(bad_texts, good_texts, dict_size),
        _calibrate(*map(np.vstack, zip(*out_of_fold_features))),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `score` (0 to 1) and `predicted` (1 if the score is at least 0.5), without a shuffle.

    Scores depend only on the full `text`, with null treated as empty. Duplicate rows are preserved, and empty
    input returns an empty result.
    """
    rows = wrap_rows(docs, make_text_udf(model.scores, "double")("text").alias("score"))
    return unwrap_rows(rows, score="score", predicted=(col("score") >= 0.5).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `min_score` in `score_quality`, preserving the input columns."""
    return (
        score_quality(wrap_rows(docs, col("text")), model)
        .filter(col("score") >= min_score)
        .select("row.*")
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a model trained on at most two thirds of the labels."""
    docs = read_table(spark, source_dir, "documents")
    is_held_out = in_fold(1, 3)
    model = train_quality_model(
        docs, read_table(spark, source_dir, "labels").filter(~is_held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> list[list[bytes]]:
    """Sample texts for each label. A bounded sample of ids is broadcast first, so no other text is shuffled."""
    labelled_ids = (
        labels.select("doc_id", "quality")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    ordered_ids = labelled_ids.orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
    sampled_ids = DataFrame.union(
        *(
            ordered_ids.filter(col("quality") == label).limit(max_rows)
            for label in (0, 1)
        )
    )
    texts = docs.select("doc_id", col("text").cast("binary")).join(
        broadcast(sampled_ids), "doc_id"
    )
    eligible_texts = texts.filter(length("text").between(1, max_bytes // 4))
    text_hash = xxhash64("text", lit(seed))
    texts = (
        eligible_texts.groupBy("doc_id", "quality")
        .agg(min_by("text", text_hash).alias("text"))
        .drop("doc_id")
        .distinct()
    )
    label_window = Window.partitionBy("quality").orderBy(text_hash, "text")
    cumulative_bytes = F.sum(length("text")).over(label_window)
    rows = sorted(
        texts.select(*alias_columns(filled=cumulative_bytes), "quality", "text")
        .filter(col("filled") <= max_bytes)
        .collect()
    )
    return [
        [bytes(row.text) for row in rows if row.quality == label] for label in (0, 1)
    ]


def _blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]


def _train_dictionaries(
    bad_texts: list[bytes], good_texts: list[bytes], dict_size: int
) -> tuple[bytes, ...]:
    blocks_by_label = [
        [block for text in texts for block in _blocks(text)]
        for texts in (bad_texts, good_texts)
    ]
    blocks_by_label = [
        blocks[: min(map(len, blocks_by_label))] for blocks in blocks_by_label
    ]
    try:
        return tuple(
            zstandard.train_dictionary(
                dict_size, blocks, k=200, d=8, level=_COMPRESSION_LEVEL
            ).as_bytes()
            for blocks in blocks_by_label
        )
    except zstandard.ZstdError:
        # Too little text to train on, so fall back to using the raw content as the dictionary.
        return tuple(b"".join(blocks) for blocks in blocks_by_label)


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    settings = {
        "level": _COMPRESSION_LEVEL,
        "write_dict_id": False,
        "write_content_size": False,
    }
    compress = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), **settings
    ).compress
    return np.array(
        [sum(len(compress(block)) for block in _blocks(text)) for text in texts]
    )


def _calibrate(
    bad_features: np.ndarray, good_features: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with Newton's method. Label smoothing keeps the weights finite on separable data."""
    features = np.vstack([bad_features, good_features])
    targets = np.repeat(
        [1 / (len(bad_features) + 2), 1 - 1 / (len(good_features) + 2)],
        [len(bad_features), len(good_features)],
    )

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        scores = _sigmoid(features @ weights)
        hessian = features.T * (
            scores * (1 - scores)
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (scores - targets) + _L2_PENALTY * weights
        )
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
    return tuple(weights.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

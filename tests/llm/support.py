"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "Ünï ✓ 😀 \x00 end", "a" * 3000]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "variant",
    "spans",
    "start",
    "digest",
    "copies",
    "size",
    "score",
    "host",
    "rest",
    "a.b",
)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(2)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with extra columns that test for name collisions."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a Zipf-like distribution, where earlier vocabulary words are more frequent."""
    rng = random.Random(seed)
    return " ".join(_make_word(int(vocab_size ** rng.random())) for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def _make_word(word_id: int) -> str:
    return "".join(
        ("ka", "lo", "mi", "ne", "su", "tré", "ba", "di", "fo", "ru")[int(digit)]
        for digit in str(word_id)
    )

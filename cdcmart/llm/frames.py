"""Spark helpers shared by the operators: table reads, document keys, Arrow UDFs and intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    struct,
    transform,
    xxhash64,
)

from cdcmart.functions.columns import alias_columns
from cdcmart.llm.texts import CHUNK_BYTES, iter_utf8_chunks
from cdcmart.session import apply_job_settings, ship_package, with_settings
from cdcmart.sinks.scratch import materialized

# The document key: the id, plus a hash of the text to distinguish rows with a duplicate or null id.
DOC_KEY_COLUMNS = ["doc", "variant"]

# Replaces a null id in a key, and sorts after all other ids.
NULL_ID_SENTINEL = 2**63 - 1

_STEP_SPARK_CONF = {
    # Each step's result is materialized, so its shuffle files can be deleted without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

Materializer = Callable[[DataFrame, str], DataFrame]


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_key() -> list[Column]:
    """Build the `DOC_KEY_COLUMNS` expressions from `doc_id` and `text`."""
    return alias_columns(
        doc=coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)),
        variant=xxhash64("text"),
    )


def wrap_rows(rows: DataFrame, *columns: Column) -> DataFrame:
    """Select `columns` and nest all input columns in a `row` struct to avoid name collisions."""
    return rows.select(*columns, struct("*").alias("row"))


def unwrap_rows(rows: DataFrame, **added: Column | str) -> DataFrame:
    """Flatten the `row` struct and append the `added` columns, which replace any of the same name."""
    original_columns = [
        name for name in rows.schema["row"].dataType.names if name.lower() not in added
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in original_columns),
        *alias_columns(**added),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than per element inside higher-order array functions."""
    return transform(array(value), func)[0]


def make_text_udf(
    process_chunk: Callable[[list[bytes]], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create a UDF from a function that maps a chunk of UTF-8 texts to one value each. Null is treated as empty."""

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_chunk(chunk) for chunk in iter_utf8_chunks(texts, chunk_bytes)]
        )

    return make_arrow_udf(process_texts, return_type)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that is evaluated once, however often its result is referenced."""
    ship_package(SparkSession.active().sparkContext)
    # The optimiser would inline a deterministic UDF into every filter on its result.
    return arrow_udf(func, return_type).asNondeterministic()


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each Arrow batch of `rows` and return the batches it yields as a DataFrame."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch)

    ship_package(rows.sparkSession.sparkContext)
    return rows.mapInArrow(process_batches, schema)


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results in the shared directory until the context exits."""
    apply_job_settings(spark)
    ship_package(spark.sparkContext)
    with with_settings(spark, _STEP_SPARK_CONF), ExitStack() as stack:
        yield lambda rows, label: stack.enter_context(materialized(rows, label))

"""Utilities for removing byte spans from texts."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, size, when

from cdcmart.llm.frames import make_arrow_udf

# UTF-8 byte offsets, from `start` (inclusive) to `end` (exclusive). Spans are sorted, disjoint and non-adjacent.
SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def get_bytes_outside_spans(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes of `text` outside all spans. With `whole_characters`, also drop partial UTF-8 characters."""

    def strip_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row_index, row_spans in enumerate(span_lists.to_pylist()):
            if row_spans:
                data = texts[row_index].as_py()
                bounds = [
                    0,
                    *(span[field] for span in row_spans for field in ("start", "end")),
                    len(data),
                ]
                remaining_bytes = b"".join(
                    data[start:end] for start, end in zip(bounds[0::2], bounds[1::2])
                )
                results[row_index] = (
                    remaining_bytes.decode(errors="ignore").encode()
                    if whole_characters
                    else remaining_bytes
                )
        return pa.array(results, pa.binary())

    data = text.cast("binary")
    return coalesce(
        make_arrow_udf(strip_spans, "binary")(when(size(spans) > 0, data), spans), data
    )


def remove_spans(rows: DataFrame) -> DataFrame:
    """Unwrap the documents in `row`, removing their `spans` from `text` and updating `n_chars` if present.

    Documents reduced to whitespace are dropped. Documents without spans are unchanged, even if empty or null.
    """
    row, has_spans = col("row"), size("spans") > 0
    remaining_text = get_bytes_outside_spans(
        row["text"], col("spans"), whole_characters=True
    ).cast("string")
    rows = rows.withColumn("rest", remaining_text).filter(
        ~has_spans | col("rest").rlike(r"\S")
    )
    updated_row = row.withField("text", col("rest"))
    if "n_chars" in (row_schema := rows.schema["row"].dataType).names:
        n_chars = length("rest").try_cast(row_schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars", when(has_spans, n_chars).otherwise(row["n_chars"])
        )
    return rows.select(updated_row.alias("row")).select("row.*")

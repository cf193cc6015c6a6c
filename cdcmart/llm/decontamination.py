"""Detect and remove benchmark contamination using a broadcast index of hashed word n-grams."""

from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_union,
    coalesce,
    col,
    get,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from cdcmart.functions.columns import is_true, alias_columns, coalesce_zero
from cdcmart.llm.frames import (
    DOC_KEY_COLUMNS,
    evaluate_once,
    document_key,
    read_table,
    make_text_udf,
    unwrap_rows,
    wrap_rows,
)
from cdcmart.llm.spans import SPANS_TYPE, remove_spans
from cdcmart.llm.texts import (
    ALPHANUMERIC,
    TokenizedTexts,
    concat_ranges,
    find_run_boundaries,
    window_hashes,
)
from cdcmart.sinks.scratch import materialize

WINDOW_WORDS = 10

# Maximum bytes of benchmark text per broadcast. The broadcast index is about five times this size.
MAX_BROADCAST_TEXT = 1 << 24

_ITEM_BUCKETS = 1 << 14
_FILTER_EXTRA_BITS = 5

# A run of matched words in a text: word indices [`first`, `last`) and byte offsets [`start`, `end`).
_MATCH_RUN_TYPE = pa.struct(
    {name: pa.int64() for name in ("first", "last", "start", "end")}
)
_MATCHES_SCHEMA = "n_words long, runs array<struct<first:long,last:long,start:long,end:long>>, item_ids array<string>"


class NgramIndex:
    """Index of benchmark n-grams, holding sorted hashes for lookup and normalised text to verify matches."""

    def __init__(
        self, item_ids: list[str | None], texts: list[bytes], window_words: int
    ) -> None:
        raw_words = TokenizedTexts(texts, ALPHANUMERIC)
        normalised = [
            _join_words(raw_words, start, end)
            for start, end in pairwise(raw_words.bounds)
        ]
        words = TokenizedTexts(normalised)
        hashes, counts = words.ngrams(window_words)
        order = np.argsort(hashes)
        item_indices = np.repeat(np.arange(len(texts), dtype=np.int32), counts)[order]
        ngram_starts = concat_ranges(words.bounds[:-1], counts)[order]
        widths = np.minimum(words.counts, window_words)[item_indices]

        self._item_ids = item_ids
        self._data = words.data
        self._hashes = hashes[order]
        self._items = item_indices
        self._starts = words.starts[ngram_starts].astype(np.int32)
        self._ends = words.ends[ngram_starts + widths - 1].astype(np.int32)
        self._widths = np.flatnonzero(np.bincount(widths)).tolist()
        filter_bits = min(len(hashes).bit_length() + _FILTER_EXTRA_BITS, 24)
        self._filter_shift = 64 - filter_bits
        self._filter = np.zeros(1 << filter_bits, bool)
        self._filter[hashes >> self._filter_shift] = True

    def scan(self, texts: list[bytes]) -> pa.Array:
        """Return the word count, runs of matched words and matching benchmark item ids for each text."""
        words = TokenizedTexts(texts, ALPHANUMERIC)
        matched_text_indices = np.full(len(words.starts), -1)
        id_sets = [set() for _ in texts]
        for text_index, start, end, item_ids in self._occurrences(words):
            matched_text_indices[start:end] = text_index
            id_sets[text_index].add(item_ids)
        runs = [[] for _ in texts]
        for start, end in pairwise(find_run_boundaries(matched_text_indices)):
            if (text_index := matched_text_indices[start]) >= 0:
                word_offset = words.bounds[text_index]
                byte_offset = words.origins[text_index]
                runs[text_index].append(
                    (
                        start - word_offset,
                        end - word_offset,
                        words.starts[start] - byte_offset,
                        words.ends[end - 1] - byte_offset,
                    )
                )
        matched_ids = pa.array(
            [list(set().union(*text_id_sets) - {None}) for text_id_sets in id_sets],
            pa.list_(pa.string()),
        )
        field_arrays = [
            words.counts,
            pa.array(runs, pa.list_(_MATCH_RUN_TYPE)),
            matched_ids,
        ]
        return pa.StructArray.from_arrays(field_arrays, ["n_words", "runs", "item_ids"])

    def _occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, frozenset[str | None]]]:
        """Yield the text index, start and end word indices, and item ids of each verified match.

        Verification is cached per n-gram, since thousands of items may share the same instructions.
        """
        word_hashes = words.hashes()
        get_item_ids = cache(self._items_with)
        for width in self._widths:
            hashes = window_hashes(word_hashes, width)
            ngram_starts = np.flatnonzero(
                self._filter[(hashes >> self._filter_shift).view(np.int64)]
            )
            lows, highs = (
                self._hashes.searchsorted(hashes[ngram_starts], side)
                for side in ("left", "right")
            )
            texts = words.bounds.searchsorted(ngram_starts, "right") - 1
            is_candidate = (lows < highs) & (
                ngram_starts + width <= words.bounds[texts + 1]
            )
            for text_index, start, low, high in np.column_stack(
                [texts, ngram_starts, lows, highs]
            )[is_candidate].tolist():
                if item_ids := get_item_ids(
                    _join_words(words, start, start + width), low, high
                ):
                    yield text_index, start, start + width, item_ids

    def _items_with(self, ngram: bytes, low: int, high: int) -> frozenset[str | None]:
        match_indices = (
            i
            for i in range(low, high)
            if self._data[self._starts[i] : self._ends[i]] == ngram
        )
        return frozenset(self._item_ids[self._items[i]] for i in match_indices)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_text: int = MAX_BROADCAST_TEXT,
) -> DataFrame:
    """Annotate each row with the n-gram overlap between its `text` and the `benchmark` items (`item_id`, `text`).

    Words are runs of ASCII digits, lowercased ASCII letters and non-ASCII characters. An n-gram is `window_words`
    consecutive words of an item, or the whole item if it is shorter. A word matches if it lies within an occurrence
    of an n-gram. Adds or replaces `n_words`, `n_hit` (the matched word count), `spans` (the byte ranges of matched
    words) and `item_ids` (as sorted strings).

    Null and empty texts have no words in either input, and an empty benchmark matches nothing. Duplicate items count
    once, and an item with a null id can match but is not listed. All rows are returned, including duplicates and null
    ids. Documents are not shuffled unless the benchmark exceeds `max_broadcast_text` bytes and is split into blocks.
    """
    rows = _with_matches(docs, benchmark, window_words, max_broadcast_text)
    return unwrap_rows(
        rows, n_words="n_words", n_hit="n_hit", spans="spans", item_ids="item_ids"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Remove the "documents" flagged by `find_contamination`, or only the matched "spans". Keeps the same columns."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"cannot remove {remove!r}")
    rows = _with_matches(docs, benchmark, window_words, MAX_BROADCAST_TEXT)
    return (
        remove_spans(rows)
        if remove == "spans"
        else rows.filter("n_hit = 0").select("row.*")
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the number of matched words and benchmark items per document, with a digest of the item ids."""
    matches = find_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
    digest = sha2(array_join("item_ids", ","), 256)
    summary = alias_columns(
        n_items=F.size("item_ids").cast("long"),
        items_sha256=digest,
        contaminated=col("n_hit") > 0,
    )
    return matches.select("doc_id", "n_words", "n_hit", *summary)


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_block_bytes: int
) -> DataFrame:
    if window_words < 1:
        raise ValueError("window_words must be positive")
    *other_blocks, last_block = _blocks(benchmark, max_block_bytes)
    rows = _scan_for_matches(
        wrap_rows(docs, *document_key()),
        _broadcast_ngram_index(last_block, window_words),
    )
    for block in other_blocks:
        windows = _broadcast_ngram_index(block, window_words)
        matched_rows = _scan_for_matches(
            wrap_rows(docs, *document_key()), windows
        ).filter(F.size("runs") > 0)
        block_matches = materialize(
            matched_rows.select(
                *DOC_KEY_COLUMNS, struct("runs", "item_ids").alias("more")
            ).dropDuplicates(DOC_KEY_COLUMNS),
            "hits",
        )
        windows.destroy()
        merged_columns = {
            name: coalesce(array_union(name, f"more.{name}"), name)
            for name in ("runs", "item_ids")
        }
        rows = (
            rows.join(block_matches, DOC_KEY_COLUMNS, "left")
            .withColumns(merged_columns)
            .drop("more")
        )

    word_intervals = _merge_intervals(
        transform(
            "runs", lambda run: struct(*alias_columns(start=run.first, end=run.last))
        )
    )
    return rows.withColumns(
        {
            "n_hit": aggregate(
                word_intervals,
                lit(0).cast("long"),
                lambda acc, run: acc + run.end - run.start,
            ),
            "spans": _merge_intervals(
                transform(
                    "runs",
                    lambda run: struct(*alias_columns(start=run.start, end=run.end)),
                )
            ),
            "item_ids": sort_array("item_ids"),
        }
    )


def _blocks(benchmark: DataFrame, max_block_bytes: int) -> list[DataFrame]:
    """Split the distinct items into size-limited blocks. Only the sizes of a fixed number of buckets are collected."""
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("binary")
    ).filter("text IS NOT NULL")
    items = items.distinct().withColumn(
        "bucket", pmod(xxhash64("item_id", "text"), lit(_ITEM_BUCKETS))
    )
    bucket_sizes = items.groupBy("bucket").agg(
        F.sum(length("text") + coalesce_zero(octet_length("item_id")))
    )
    block_starts, block_bytes = [0], 0
    for bucket, size in sorted(bucket_sizes.collect()):
        if size > max_block_bytes:
            raise ValueError(
                f"benchmark items of {size} bytes cannot be parted; raise max_broadcast_text"
            )
        if (block_bytes := block_bytes + size) > max_block_bytes:
            block_starts, block_bytes = [*block_starts, bucket], size
    return [
        items.filter(col("bucket").between(start, end - 1))
        for start, end in pairwise([*block_starts, _ITEM_BUCKETS])
    ]


def _broadcast_ngram_index(block: DataFrame, window_words: int) -> Broadcast:
    items = block.toArrow()
    windows = NgramIndex(
        items["item_id"].to_pylist(), items["text"].to_pylist(), window_words
    )
    return block.sparkSession.sparkContext.broadcast(windows)


def _scan_for_matches(rows: DataFrame, windows: Broadcast) -> DataFrame:
    matches = make_text_udf(partial(_scan, windows), _MATCHES_SCHEMA)("row.text")
    return rows.withColumn("findings", matches).select(*rows.columns, "findings.*")


def _scan(windows: Broadcast, texts: list[bytes]) -> pa.Array:
    return windows.value.scan(texts)


def _join_words(words: TokenizedTexts, start_word: int, end_word: int) -> bytes:
    byte_ranges = zip(
        words.starts[start_word:end_word].tolist(),
        words.ends[start_word:end_word].tolist(),
    )
    return b" ".join([words.data[start:end] for start, end in byte_ranges])


def _merge_intervals(intervals: Column) -> Column:
    """Merge overlapping or adjacent intervals and return them in order.

    Starts and ends are sorted independently; there is a gap wherever an end is less than the next start.
    """

    def merge(endpoints: Column) -> Column:
        merged_starts = F.filter(
            endpoints.starts,
            lambda start, i: (i == 0) | (start > get(endpoints.ends, i - 1)),
        )
        merged_ends = F.filter(
            endpoints.ends, lambda end, i: ~is_true(get(endpoints.starts, i + 1) <= end)
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(*alias_columns(start=start, end=end)),
        )

    endpoints = struct(
        *alias_columns(
            starts=sort_array(intervals["start"]), ends=sort_array(intervals["end"])
        )
    )
    return evaluate_once(endpoints, merge).cast(SPANS_TYPE)

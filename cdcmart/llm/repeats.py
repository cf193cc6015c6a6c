"""Exact substring deduplication, using longest previous factors over a partitioned suffix array.

A *window* is the first `min_length` bytes of a suffix. Its *anchor* is its minimizer: the minimum hash among its
substrings of a fixed length. Equal windows have equal anchors, so the suffix array can be partitioned by anchor
without losing matches. Consecutive windows with the same anchor are grouped into a *piece*.

1. Split texts into pieces and shuffle only their hashes and positions. Identical pieces are aggregated before the
   shuffle and represented by their first occurrence, so a passage with a billion copies is sorted once.
2. Fetch bytes only for pieces that share an anchor with a different piece or may contain internal repeats. Sort
   their suffixes, and *retain* each window whose longest previous factor is shorter than the window.
3. If an anchor has too many windows for one sort, split its pieces again using longer substrings. In the last
   pass each piece is a single window and its own anchor, so deduplicating the pieces is sufficient.
4. Remove the bytes covered by each document's non-retained windows.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cdcmart.functions.columns import alias_columns
from cdcmart.llm.frames import (
    DOC_KEY_COLUMNS,
    Materializer,
    document_key,
    map_batches,
    read_table,
    steps,
    unwrap_rows,
    wrap_rows,
)
from cdcmart.llm.spans import SPANS_TYPE, get_bytes_outside_spans, remove_spans
from cdcmart.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from cdcmart.llm.texts import (
    byte_window_hashes,
    counts_to_offsets,
    concat_ranges,
    find_run_boundaries,
    iter_utf8_chunks,
)
from cdcmart.sinks.scratch import materialize

MIN_LENGTH = 400

# Maximum total bytes of one anchor's windows in a single sort.
MAX_SORT_BYTES = 1 << 25

# Number of candidate substrings for a window's anchor in each pass.
_CHOICES = (256, 16, 1)
_MAX_PIECE_WINDOWS = 1 << 13
_WINDOWS_PER_SORT = 1 << 12
_WINDOWS_PER_GROUP = 1 << 15

_LOCATION_SCHEMA = "doc long, variant long, start long, windows long"
_PIECE_SCHEMA = f"{_LOCATION_SCHEMA}, anchor long, copies long"


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    keep_first: bool = True,
    max_sort_bytes: int = MAX_SORT_BYTES,
) -> DataFrame:
    """Add `spans`: the maximal byte ranges of `text` covered by repeated substrings of `min_length` bytes.

    With `keep_first`, a substring is a repeat if it also occurs earlier, ordered by `doc_id` and offset; otherwise,
    if it occurs anywhere else. Matches may overlap within a document, but never cross document boundaries.

    All rows and other columns are preserved; an existing `spans` column is replaced. Null, empty and short texts
    have no spans. Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same
    id and text share a position, so `keep_first` treats them as one row. Empty input returns an empty result.
    """
    return unwrap_rows(
        _with_spans(docs, min_length, keep_first, max_sort_bytes), spans="spans"
    )


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove repeated passages from `text`, keeping the first occurrence; see `find_repeated_spans`.

    Columns are preserved. Characters are never split, and documents reduced to whitespace are dropped.
    """
    return remove_spans(_with_spans(docs, min_length, True, MAX_SORT_BYTES))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how much of each document occurs more than once in the corpus, with a digest of the remaining bytes."""
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", coalesce("text", lit("")).alias("text")
    )
    return find_repeated_spans(docs, keep_first=False).select(
        "doc_id",
        *alias_columns(
            n_bytes=octet_length("text").cast("long"),
            n_removed=aggregate(
                "spans",
                lit(0).cast("long"),
                lambda total, span: total + span.end - span.start,
            ),
            n_spans=size("spans").cast("long"),
            kept_sha256=sha2(get_bytes_outside_spans(col("text"), col("spans")), 256),
        ),
    )


def _with_spans(
    docs: DataFrame, length: int, keep_first: bool, max_sort_bytes: int
) -> DataFrame:
    if length < 1:
        raise ValueError("min_length must be positive")
    full_text_columns = alias_columns(
        origin=lit(0).cast("long"),
        copies=lit(1).cast("long"),
        data=col("text").cast("binary"),
    )
    texts = docs.filter(octet_length("text") >= length).select(
        *document_key(), *full_text_columns
    )
    end_sentinels = texts.select(
        *DOC_KEY_COLUMNS,
        *alias_columns(start=F.length("data") - length + 1, windows=lit(0)),
    )
    with steps(docs.sparkSession) as store:
        retained_runs = _find_retained_windows(
            texts, length, keep_first, max_sort_bytes // length, store
        )
        spans = materialize(
            _compute_gap_spans(
                reduce(DataFrame.unionByName, retained_runs, end_sentinels), length
            ),
            "repeated-spans",
        )
    # Spans grow with the corpus, so they are never broadcast; a shuffle hash join avoids sorting the texts.
    rows = wrap_rows(docs, *document_key()).join(
        spans.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left"
    )
    return rows.withColumn("spans", coalesce("spans", array().cast(SPANS_TYPE)))


def _find_retained_windows(
    texts: DataFrame,
    length: int,
    keep_first: bool,
    max_anchor_windows: int,
    store: Materializer,
) -> Iterator[DataFrame]:
    """Yield DataFrames of retained window runs. In `texts`, `origin` is the offset of `data` within its document."""
    for choices in sorted(
        {min(choices, (length * 2 + 2) // 3) for choices in _CHOICES}, reverse=True
    ):
        pieces = _deduplicate_pieces(texts, length, choices, store)
        is_resolved = col("load").isNull()
        yield pieces.filter(
            is_resolved & (lit(keep_first) | (col("copies") == 1))
        ).select(*DOC_KEY_COLUMNS, "start", "windows")
        if choices == 1:
            return

        candidates = store(
            _with_piece_data(pieces.filter(~is_resolved), texts, length),
            "contested-pieces",
        )
        is_oversized = col("load") > max_anchor_windows
        n_windows, any_oversized = candidates.agg(
            F.sum(when(~is_oversized, col("windows"))), bool_or(is_oversized)
        ).first()
        if n_windows:
            group_id = pmod(
                xxhash64("anchor"), lit(n_windows // _WINDOWS_PER_GROUP + 1)
            )
            groups = (
                candidates.filter(~is_oversized)
                .withColumn("group", group_id)
                .groupBy("group")
            )
            yield groups.applyInArrow(
                lambda group: _find_retained_runs_in_group(group, length, keep_first),
                _LOCATION_SCHEMA,
            )
        if not any_oversized:
            return
        texts = candidates.filter(is_oversized).select(
            *DOC_KEY_COLUMNS, col("start").alias("origin"), "copies", "data"
        )


def _deduplicate_pieces(
    texts: DataFrame, length: int, choices: int, store: Materializer
) -> DataFrame:
    """Keep the first occurrence of each piece. `load` is its anchor's window count, or null if none can match."""
    split_batch = partial(_split_batch, length=length, choices=choices)
    pieces = map_batches(
        texts, split_batch, f"{_PIECE_SCHEMA}, origin long, digest long, echoes boolean"
    )
    agg_exprs = alias_columns(
        first=F.min(struct(*DOC_KEY_COLUMNS, "start", "windows", "origin", "echoes")),
        copies=F.sum("copies"),
    )
    distinct_pieces = store(
        pieces.groupBy("anchor", "digest")
        .agg(*agg_exprs)
        .select("first.*", "anchor", "copies"),
        "pieces",
    )
    if choices == 1:
        return distinct_pieces.withColumn("load", lit(None).cast("long"))
    window_count = when((count("*") > 1) | bool_or("echoes"), F.sum("windows"))
    candidate_anchors = (
        distinct_pieces.groupBy("anchor")
        .agg(window_count.alias("load"))
        .filter("load IS NOT NULL")
    )
    return store(
        distinct_pieces.join(candidate_anchors, "anchor", "left"), "weighed-pieces"
    )


def _split_batch(
    texts: pa.RecordBatch, length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    row_offset = 0
    for chunk in iter_utf8_chunks(texts["data"]):
        pieces = [
            (row_index, *piece)
            for row_index, data in enumerate(chunk, row_offset)
            for piece in _split_text(data, length, choices)
        ]
        row_indices, starts, window_counts, anchors, digests, repeat_flags = (
            np.array(pieces, np.uint64).view(np.int64).T
        )
        doc, variant, copies, origin = (
            texts[name].to_numpy()[row_indices]
            for name in (*DOC_KEY_COLUMNS, "copies", "origin")
        )
        yield pa.record_batch(
            [
                doc,
                variant,
                origin + starts,
                window_counts,
                anchors,
                copies,
                origin,
                digests,
                repeat_flags > 0,
            ],
            names=[
                *DOC_KEY_COLUMNS,
                "start",
                "windows",
                "anchor",
                "copies",
                "origin",
                "digest",
                "echoes",
            ],
        )
        row_offset += len(chunk)


def _split_text(
    data: bytes, length: int, choices: int
) -> Iterator[tuple[int, int, int, int, bool]]:
    """Yield the start, window count, anchor, digest and internal repeat flag (`echoes`) for each piece of a text.

    The flag is set if the bytes common to all of a piece's windows recur later in it. Only then can two of its
    windows be equal.
    """
    for offset in range(0, len(data) - length + 1, _MAX_PIECE_WINDOWS):
        segment = data[offset : offset + _MAX_PIECE_WINDOWS + length - 1]
        anchors = byte_window_hashes(segment, length - choices + 1)
        n_covered = 1
        while n_covered < choices:
            step = min(n_covered, choices - n_covered)
            anchors = np.minimum(anchors[:-step], anchors[step:])
            n_covered = n_covered + step
        bounds = (
            find_run_boundaries(anchors) if choices > 1 else np.arange(len(anchors) + 1)
        )
        for (start, end), anchor in zip(
            pairwise(bounds.tolist()), anchors[bounds[:-1]].tolist()
        ):
            piece = segment[start : end + length - 1]
            n_windows = end - start
            may_repeat = piece.find(piece[n_windows - 1 : length], n_windows) >= 0
            yield offset + start, n_windows, anchor, xxhash.xxh3_64_intdigest(
                piece
            ), may_repeat


def _with_piece_data(pieces: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Add each piece's bytes as `data`. Pieces are grouped by text before the join to avoid copying a text per piece."""

    def slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in iter_utf8_chunks(batch["data"]):
            chunk_rows = batch[: len(chunk)]
            batch = batch[len(chunk) :]
            chunk_pieces = pa.RecordBatch.from_struct_array(
                chunk_rows["wanted"].flatten()
            )
            row_indices = pc.list_parent_indices(chunk_rows["wanted"]).to_numpy()
            starts = (
                chunk_pieces["start"].to_numpy()
                - chunk_rows["origin"].to_numpy()[row_indices]
            )
            ends = starts + chunk_pieces["windows"].to_numpy() + length - 1
            data = [
                chunk[row_index][start:end]
                for row_index, start, end in zip(
                    row_indices.tolist(), starts.tolist(), ends.tolist()
                )
            ]
            yield chunk_pieces.append_column("data", pa.array(data, pa.binary()))

    join_keys = [*DOC_KEY_COLUMNS, "origin"]
    piece_struct = struct(
        *DOC_KEY_COLUMNS, "start", "windows", "anchor", "copies", "load"
    )
    pieces_by_text = pieces.groupBy(join_keys).agg(
        collect_list(piece_struct).alias("wanted")
    )
    texts_with_pieces = (
        texts.dropDuplicates(join_keys)
        .join(pieces_by_text, join_keys)
        .select("origin", "data", "wanted")
    )
    return map_batches(
        texts_with_pieces, slice_batch, f"{_PIECE_SCHEMA}, load long, data binary"
    )


def _find_retained_runs_in_group(
    pieces: pa.Table, length: int, keep_first: bool
) -> pa.Table:
    """Find the retained window runs across all pieces in a group of anchors, sorting a few anchors at a time."""
    pieces = pieces.sort_by(
        [(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")]
    )
    pieces = pieces.append_column(
        "position", [counts_to_offsets(pieces["windows"].to_numpy())[:-1]]
    ).sort_by("anchor")
    anchor_bounds = find_run_boundaries(pieces["anchor"].to_numpy())
    batch_ids = (
        counts_to_offsets(pieces["windows"].to_numpy())[anchor_bounds[:-1]]
        // _WINDOWS_PER_SORT
    )
    batches = (
        pieces[start:end]
        for start, end in pairwise(anchor_bounds[find_run_boundaries(batch_ids)])
    )
    return pa.concat_tables(
        _find_retained_runs(batch, length, keep_first) for batch in batches
    )


def _find_retained_runs(pieces: pa.Table, length: int, keep_first: bool) -> pa.Table:
    window_counts = pieces["windows"].to_numpy()
    piece_indices = np.repeat(np.arange(len(pieces)), window_counts)
    offsets = concat_ranges(0, window_counts)
    starts = counts_to_offsets(window_counts + length - 1)[piece_indices] + offsets
    suffix_array, lcp = sort_suffixes(
        b"".join(pieces["data"].to_pylist()), starts, length
    )
    positions = (pieces["position"].to_numpy()[piece_indices] + offsets)[suffix_array]

    is_retained = np.empty(len(suffix_array), bool)
    is_retained[suffix_array] = (
        longest_previous_factors(positions, lcp, length) < length
    )
    if not keep_first:
        is_retained[suffix_array] &= (
            longest_previous_factors(-positions, lcp, length) < length
        )
        is_retained &= pieces["copies"].to_numpy()[piece_indices] == 1

    bounds = find_run_boundaries(piece_indices * 2 + is_retained)
    is_retained_run = is_retained[bounds[:-1]]
    run_starts = bounds[:-1][is_retained_run]
    doc, variant, start = (
        pieces[name].to_numpy()[piece_indices[run_starts]]
        for name in (*DOC_KEY_COLUMNS, "start")
    )
    return pa.table(
        [doc, variant, start + offsets[run_starts], np.diff(bounds)[is_retained_run]],
        [*DOC_KEY_COLUMNS, "start", "windows"],
    )


def _compute_gap_spans(retained_runs: DataFrame, length: int) -> DataFrame:
    """Return each document's merged byte spans for the windows in the gaps between its retained runs."""
    window_spec = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")
    previous_run_end = lag(col("start") + col("windows"), 1, 0).over(window_spec)
    gaps = retained_runs.withColumn("first", previous_run_end).filter("first < start")
    gaps = gaps.withColumn("end", col("start") + length - 1)
    is_new_span = (col("first") > lag("end", 1, -1).over(window_spec)).cast("int")
    gaps_with_span_id = gaps.withColumn("span", F.sum(is_new_span).over(window_spec))
    spans = gaps_with_span_id.groupBy(*DOC_KEY_COLUMNS, "span").agg(
        *alias_columns(start=F.min("first"), end=F.max("end"))
    )
    return spans.groupBy(DOC_KEY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )

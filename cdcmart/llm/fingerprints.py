"""Order MinHash (Marçais et al., 2019): locality-sensitive text fingerprints for edit distance."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnotnull,
    least,
    length,
    lit,
    sequence,
    size,
    substring,
    when,
)

from cdcmart.functions.columns import ColumnOrName
from cdcmart.llm.frames import make_text_udf, unwrap_rows, wrap_rows
from cdcmart.llm.texts import (
    byte_window_hashes,
    hash_family,
    mix64,
    concat_ranges,
    find_run_boundaries,
    argsort_hashes,
)

K = 8
TUPLE_SIZE = 2
SLOTS = 64

SLOT_BYTES = 4
_MAX_CELLS_PER_CHUNK = 1 << 16


def order_minhash(
    text: ColumnOrName,
    k: int = K,
    tuple_size: int = TUPLE_SIZE,
    slots: int = SLOTS,
    seed: int = 0,
) -> Column:
    """Compute the fingerprint of a text as one binary value of `slots` four-byte hashes.

    Each k-mer (`k` consecutive UTF-8 bytes) is tagged with its occurrence number. Each slot applies its own random
    permutation to the tagged k-mers, selects the smallest `tuple_size`, and hashes them in text order.
    Unlike plain MinHash, the fingerprint therefore changes when passages are repeated or reordered.

    A text too short for one tuple is hashed whole, so it only matches exact duplicates. Null is treated as empty.
    """
    if min(k, tuple_size, slots) < 1:
        raise ValueError("k, tuple_size and slots must be positive")
    sketch = partial(
        _compute_fingerprint,
        k=k,
        tuple_size=tuple_size,
        family=hash_family(slots, seed),
    )
    return make_text_udf(
        lambda texts: pa.array(map(sketch, texts), pa.binary()), "binary"
    )(text)


def fingerprint_documents(docs: DataFrame, **minhash_params: int) -> DataFrame:
    """Add or replace the `fingerprint` of each row's `text` without a shuffle; see `order_minhash`.

    Rows are processed independently, so duplicate rows and null ids are preserved, and the input may be empty.
    """
    return unwrap_rows(
        wrap_rows(docs), fingerprint=order_minhash("row.text", **minhash_params)
    )


def fingerprint_similarity(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the fraction of matching slots in two fingerprints with the same parameters, or null if either is null."""
    slot_starts = sequence(lit(1), least(length(a), length(b)), lit(SLOT_BYTES))
    matching_slots = F.filter(
        slot_starts,
        lambda start: substring(a, start, SLOT_BYTES)
        == substring(b, start, SLOT_BYTES),
    )
    return when(isnotnull(a) & isnotnull(b), size(matching_slots) / size(slot_starts))


def _compute_fingerprint(
    text: bytes, k: int, tuple_size: int, family: np.ndarray
) -> bytes:
    if len(text) < k + tuple_size - 1:
        return xxhash.xxh32_digest(text) * len(family)
    kmers = byte_window_hashes(text, k)
    positions = argsort_hashes(kmers)
    sorted_kmers = kmers[positions]
    occurrences = concat_ranges(0, np.diff(find_run_boundaries(sorted_kmers)))
    tagged_kmers = (mix64(sorted_kmers + occurrences.view(np.uint64)) >> 32).astype(
        np.uint32
    )

    min_indices = np.empty((tuple_size, len(family)), np.int64)
    chunk_size = _MAX_CELLS_PER_CHUNK // len(tagged_kmers) + 1
    for start in range(0, len(family), chunk_size):
        ranks = family[start : start + chunk_size, None] * tagged_kmers
        for indices in min_indices[:, start : start + chunk_size]:
            indices[:] = ranks.argmin(axis=1)
            ranks[np.arange(len(ranks)), indices] = 2**32 - 1

    hashes = np.zeros(len(family), np.uint64)
    for kmer in kmers[np.sort(positions[min_indices], axis=0)]:
        hashes = mix64(hashes + kmer)
    return hashes.astype(">u4").tobytes()

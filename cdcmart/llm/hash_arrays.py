"""Totals keyed by 64-bit hash, aggregated in Spark and stored as sorted arrays that workers memory-map.

The leading bits of a hash select its shard, and the next 48 are its key within the shard. A shard file holds the
entry count, the sorted entries and the distinct rows of totals. Each entry packs a key and a row index into eight
bytes. Shards have a fixed size, so apart from full hash collisions, the probability that a lookup matches another
hash's entry does not grow with the table: it is about two in a billion.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cdcmart.llm.texts import mix64, find_run_boundaries, unique_with_inverse

ENTRIES_PER_SHARD = 1 << 19

# Output schema of `ShardedHashTable.subtotals`.
SUBTOTALS_SCHEMA = "shard long, keys binary, totals binary"

_ROW_BITS = 16


@dataclass(frozen=True)
class ShardedHashTable:
    """Lookup table mapping each hash to `width` totals, stored as `2 ** shard_bits` files in `folder`."""

    folder: str
    width: int
    shard_bits: int

    def subtotals(
        self, hashes: np.ndarray, values: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        """Sum each of the `width` value arrays by hash, and serialize the sums into one row per shard."""
        hashes, totals = _sum_by_key(hashes, values)
        shards, keys = self._split(hashes)
        bounds = find_run_boundaries(shards)
        shard_slices = [slice(start, end) for start, end in pairwise(bounds)]
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.record_batch(
            {
                "shard": shards[bounds[:-1]].view(np.int64),
                "keys": [
                    compress(_encode_byte_planes(keys[shard_slice]))
                    for shard_slice in shard_slices
                ],
                "totals": [
                    compress(totals[:, shard_slice].T.astype(np.float32).tobytes())
                    for shard_slice in shard_slices
                ],
            }
        )

    def write(
        self,
        subtotals: DataFrame,
        summarize: Callable[[np.ndarray], list[int]],
        n_stats: int,
    ) -> list[int]:
        """Aggregate `subtotals` and write the shards. Return the statistics from `summarize`, summed across shards."""

        def write_shard(partials: pa.Table) -> pa.Table:
            decompress = zstandard.ZstdDecompressor().decompress
            keys = np.concatenate(
                [
                    _decode_byte_planes(decompress(blob))
                    for blob in partials["keys"].to_pylist()
                ]
            )
            values = np.frombuffer(
                b"".join(map(decompress, partials["totals"].to_pylist())), np.float32
            )
            keys, totals = _sum_by_key(keys, values.reshape(-1, self.width).T)
            _write_atomically(
                f"{self.folder}/{partials['shard'][0]}.bin",
                _serialize_shard(keys, totals),
            )
            return pa.table(
                {"figures": pa.array([summarize(totals)], pa.list_(pa.int64()))}
            )

        # Write empty shards too, so that a missing file is an error rather than a count of zero.
        spark = subtotals.sparkSession
        empty_blob = lit(zstandard.compress(b""))
        partials = subtotals.union(
            spark.range(1 << self.shard_bits).select("id", empty_blob, empty_blob)
        )
        shard_stats = partials.groupBy("shard").applyInArrow(
            write_shard, "figures array<long>"
        )
        return list(
            shard_stats.agg(*(F.sum(col("figures")[i]) for i in range(n_stats))).first()
        )

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the totals as an array of shape `(width, len(hashes))`, with zeros for missing hashes."""
        unique_hashes, inverse = unique_with_inverse(hashes)
        shards, keys = self._split(unique_hashes)
        result = np.zeros((len(keys), self.width))
        for start, end in pairwise(find_run_boundaries(shards).tolist()):
            entries, rows = _mmap_shard(self.folder, int(shards[start]), self.width)
            if len(entries):
                row_mask = _row_mask(len(rows))
                lookup_keys = keys[start:end] & ~row_mask
                row_indices = (
                    entries.take(entries.searchsorted(lookup_keys), mode="clip")
                    ^ lookup_keys
                )
                match_indices = np.flatnonzero(row_indices <= row_mask)
                result[start + match_indices] = rows.take(
                    row_indices[match_indices].view(np.int64), axis=0
                )
        return result.take(inverse, axis=0).T

    def _split(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes >> 64 - self.shard_bits, hashes << self.shard_bits & ~_row_mask(1)


def _sum_by_key(
    keys: np.ndarray, values: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = unique_with_inverse(keys)
    return unique_keys, np.stack(
        [np.bincount(inverse, weights) for weights in values], dtype=np.float64
    )


def _encode_byte_planes(keys: np.ndarray) -> bytes:
    """Delta-encode sorted keys and split them into byte planes, so that all-zero planes compress well."""
    deltas = keys.copy()
    deltas[1:] -= keys[:-1]
    return deltas.view(np.uint8).reshape(-1, 8).T.tobytes()


def _decode_byte_planes(planes: bytes) -> np.ndarray:
    return (
        np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(np.uint64).cumsum()
    )


def _row_mask(n_rows: int) -> np.uint64:
    return np.uint64((1 << max(_ROW_BITS, (n_rows - 1).bit_length())) - 1)


def _serialize_shard(keys: np.ndarray, totals: np.ndarray) -> bytes:
    row_hashes = np.zeros(len(keys), np.uint64)
    for total in totals:
        row_hashes = mix64(row_hashes + total.view(np.uint64))
    row_indices, unique_hashes = pd.factorize(row_hashes)
    rows = np.empty((len(unique_hashes), len(totals)))
    rows[row_indices] = totals.T
    entries = keys & ~_row_mask(len(rows)) | row_indices.view(np.uint64)
    return np.uint64(len(entries)).tobytes() + entries.tobytes() + rows.tobytes()


def _is_mounted(uri: str) -> bool:
    return urlparse(uri).scheme in ("", "file")


def _write_atomically(uri: str, content: bytes) -> None:
    """Write to a temporary file and rename it, so that a retried or failed task never leaves a partial file."""
    filesystem, path = (
        (fs.LocalFileSystem(), urlparse(uri).path)
        if _is_mounted(uri)
        else fs.FileSystem.from_uri(uri)
    )
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def _fetch_local_copy(uri: str) -> str:
    """Download a file unless cached and return its local path. Each executor keeps one copy, shared by its workers."""
    local_path = Path(
        SparkFiles.getRootDirectory(),
        "hash-arrays",
        xxhash.xxh3_128_hexdigest(uri.encode()),
    ).absolute()
    if not local_path.exists():
        filesystem, path = fs.FileSystem.from_uri(uri)
        with filesystem.open_input_stream(path) as stream:
            _write_atomically(str(local_path), stream.read())
    return str(local_path)


@lru_cache(maxsize=1 << 14)
def _mmap_shard(folder: str, shard: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Memory-map a shard and return its entries and rows, using a local copy if `folder` is not mounted."""
    uri = f"{folder}/{shard}.bin"
    with pa.memory_map(
        urlparse(uri).path if _is_mounted(uri) else _fetch_local_copy(uri)
    ) as file:
        content = np.frombuffer(file.read_buffer(), np.uint64)
    entries, rows = np.split(content[1:], [int(content[0])])
    return entries, rows.view(np.float64).reshape(-1, width)

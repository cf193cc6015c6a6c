"""A versioned Parquet table with staged writes and atomic commits.

Spark writes new rows, and tombstones for the rows they replace, to new directories under `data/`. They
become visible once a numbered manifest under `versions/` references them. Referenced files are never
modified or deleted, so readers see a consistent snapshot and a failed write leaves the table unchanged.
If two writers start from the same version, only one can commit.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    lit,
    shiftright,
    xxhash64,
)

from cdcmart.functions.columns import alias_columns
from cdcmart.operators.joins import bit_mask, bloom_filter_log_words, apply_bloom_filter
from cdcmart.operators.selections import DateRangeSelection, Selection, KeySelection
from cdcmart.sinks.folder import Folder
from cdcmart.sinks.layout import Layout, day_column_name
from cdcmart.sinks.versions import FileSet, Version

Audit = Callable[[DataFrame], None]

# A tombstone identifies a deleted row by position: its file name and its row index in that file.
_POSITION_COLUMNS = {"_file": "string", "_row": "bigint"}

# Above this count, readers pack tombstones into a bitmap with one word per 64 consecutive rows.
_SMALL_TOMBSTONE_COUNT = 100_000

# Maximum number of bitmap words to broadcast. Larger bitmaps use a shuffle join.
MAX_TOMBSTONE_WORDS = 2_000_000

# Up to this fraction of `rows_per_file`, shuffling the whole table is cheaper than building a Bloom filter.
_UNFILTERED_FRACTION = 1 / 8


class WriteConflictError(RuntimeError):
    """A concurrent writer committed first. Reopen the table and retry the write."""


@dataclass(frozen=True)
class Table:
    """A table snapshot at version `number`, which is 0 if the table does not exist yet.

    `audit` validates the rows of each new version before it is committed, and aborts the write by raising.
    """

    spark: SparkSession
    folder: Folder
    layout: Layout
    audit: Audit | None = None
    number: int = 0
    version: Version = field(default_factory=Version)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        layout: Layout = Layout(),
        audit: Audit | None = None,
    ) -> Self:
        """Open the latest version of the table at `path`."""
        return cls(spark, Folder(spark, path), layout, audit).newest()

    def newest(self) -> Self:
        """Return the latest committed snapshot."""
        return self.at(int(self.folder.last_entry("versions") or 0))

    def at(self, number: int) -> Self:
        """Return the snapshot at committed version `number`."""
        if number == self.number:
            return self
        return replace(
            self,
            number=number,
            version=Version.from_json(self.folder.read_document(_version_path(number))),
        )

    def draft(self, **changes: object) -> Self:
        """Return a draft with `changes` applied to its manifest, invisible to other readers until committed."""
        return replace(self, version=replace(self.version, **changes))

    def publish(self) -> Self:
        """Commit this draft as the next version after its base version."""
        next_snapshot = replace(self, number=self.number + 1)
        if self.audit:
            self.audit(next_snapshot.read())
        if not self.folder.create_document(
            _version_path(next_snapshot.number), self.version.to_json()
        ):
            raise WriteConflictError(
                f"{self.folder.path} has changed since version {self.number}"
            )
        return next_snapshot

    @property
    def exists(self) -> bool:
        return self.number > 0

    @property
    def row_count(self) -> int:
        return self.version.content.rows - self.version.tombstones.rows

    @property
    def is_small(self) -> bool:
        """Whether all rows would fit in one file."""
        return self.row_count <= self.layout.rows_per_file

    def newest_mark(self) -> datetime | None:
        """Return the high watermark of the layout's `mark` column, skipping the scan if the last write set it."""
        watermark = self.version.added.newest
        if watermark and watermark == self.version.content.newest:
            return datetime.fromisoformat(watermark)
        return (
            self.read().agg(F.max(self.layout.mark)).first()[0]
            if self.row_count
            else None
        )

    def read(self, date_range: DateRangeSelection | None = None) -> DataFrame:
        """Read all live rows, or those in `date_range`, with lowercase column names."""
        if not self.exists:
            raise FileNotFoundError(
                f"no table has been published at {self.folder.path}"
            )
        df = self.read_paths(self.version.content.paths, date_range)
        tombstones = self.version.tombstones
        return (
            self._join_tombstones(df, tombstones, "left_anti")
            if tombstones.rows
            else df
        )

    def read_around(
        self, keys_df: DataFrame, date_range: DateRangeSelection | None = None
    ) -> DataFrame:
        """Read a superset of the rows matching `keys_df`, so a later join avoids shuffling all of a large table."""
        return self.around(self.read(date_range), keys_df)

    def around(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Prefilter `df`, read from this table, with a Bloom filter on `keys_df` unless it is cheap to shuffle."""
        if self.row_count <= _UNFILTERED_FRACTION * self.layout.rows_per_file:
            return df
        return apply_bloom_filter(
            df, keys_df, log_words=bloom_filter_log_words(self.row_count)
        )

    def read_part(
        self, selection: Selection, within: DateRangeSelection | None = None
    ) -> DataFrame:
        """Read the rows matching `selection`. `within` limits the scan to a date range known to contain them."""
        if isinstance(selection, DateRangeSelection):
            return self.read(selection)
        return selection.inside(
            self.read_around(selection.keys, within)
            if isinstance(selection, KeySelection)
            else self.read(within)
        )

    def read_changes(self, since_version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and the rows added after `since_version`. Rewritten rows appear in both.

        Each file is read once, regardless of the number of versions. A row inserted and then deleted within the
        range appears in both or in neither.
        """
        snapshots = [
            self.at(number) for number in range(since_version, self.number + 1)
        ]
        if any(snapshot.version.replaced_all for snapshot in snapshots[1:]):
            return snapshots[0].read(), self.read()
        new_paths = [
            path for snapshot in snapshots[1:] for path in snapshot.version.added.paths
        ]
        added_df = self.read_paths(new_paths)
        tombstones = sum(
            (snapshot.version.removed for snapshot in snapshots[1:]), FileSet()
        )
        if not tombstones.rows:
            return self.read_paths([]), added_df
        pre_delete_snapshots = [
            before
            for before, after in pairwise(snapshots)
            if after.version.removed.rows
        ]
        paths = {
            path
            for snapshot in pre_delete_snapshots
            for path in snapshot.version.content.paths
        }
        # The largest snapshot determines whether the tombstones are small enough to broadcast.
        largest_snapshot = max(
            pre_delete_snapshots, key=lambda snapshot: snapshot.version.content.rows
        )
        if not paths.isdisjoint(new_paths):
            added_df = largest_snapshot._join_tombstones(
                added_df, tombstones, "left_anti"
            )
        existing_df = self.read_paths(sorted(paths.difference(new_paths)))
        return (
            largest_snapshot._join_tombstones(existing_df, tombstones, "left_semi"),
            added_df,
        )

    def read_paths(
        self, paths: Sequence[str], date_range: DateRangeSelection | None = None
    ) -> DataFrame:
        """Read the table-relative `paths` without applying tombstones. Missing columns are null."""
        columns = self.version.columns
        if not date_range:
            return self._scan(paths, columns)
        day_column = day_column_name(date_range.time, columns[date_range.time])
        return (
            self._scan(paths, columns | {day_column: "date"})
            .filter(date_range.holds(col(day_column)))
            .drop(*{day_column} - columns.keys())
        )

    def read_tombstones(self) -> DataFrame:
        """Read the position (`_file`, `_row`) of each deleted row."""
        return self._scan(self.version.tombstones.paths, _POSITION_COLUMNS)

    def stage(self, df: DataFrame) -> FileSet:
        """Write `df` to a new directory that no version references yet."""
        return self._write(self.layout.arrange(df))

    def stage_tombstones(self, positions_df: DataFrame) -> FileSet:
        """Stage row positions as tombstones, rebalancing to avoid one small file per task."""
        return self._write(positions_df.hint("rebalance", "_file"))

    def _scan(self, paths: Sequence[str], columns: dict[str, str]) -> DataFrame:
        reader = self.spark.read.schema(
            ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
        )
        return reader.parquet(*(f"{self.folder.path}/{path}" for path in paths))

    def _join_tombstones(
        self, df: DataFrame, tombstones: FileSet, how: str
    ) -> DataFrame:
        tombstones_df = self._scan(tombstones.paths, _POSITION_COLUMNS).withColumn(
            "_file", xxhash64("_file")
        )
        metadata = df.metadataColumn("_metadata")
        row_index = metadata["row_index"]
        estimated_rows = tombstones.rows
        if estimated_rows <= _SMALL_TOMBSTONE_COUNT:
            is_deleted = row_index == col("_row")
        else:
            grouped_by_word = tombstones_df.groupBy(
                "_file", shiftright("_row", 6).alias("_word")
            )
            tombstones_df = grouped_by_word.agg(
                bit_or(bit_mask(col("_row"))).alias("_dead")
            )
            is_deleted = (shiftright(row_index, 6) == col("_word")) & (
                bit_mask(row_index).bitwiseAND(col("_dead")) != 0
            )
            estimated_rows = min(estimated_rows, self.version.content.rows // 64)
        join_condition = [xxhash64(metadata["file_name"]) == col("_file"), is_deleted]
        return df.join(
            (
                broadcast(tombstones_df)
                if estimated_rows <= MAX_TOMBSTONE_WORDS
                else tombstones_df
            ),
            join_condition,
            how,
        )

    def _write(self, df: DataFrame) -> FileSet:
        path = f"data/{uuid.uuid4().hex}"
        observation = Observation()
        watermark_column = (
            col(self.layout.mark) if self.layout.mark in df.columns else lit(None)
        )
        writer = df.observe(
            observation,
            *alias_columns(
                rows=count("*"), newest=F.max(watermark_column).cast("string")
            ),
        ).write
        writer.options(**self.layout.write_options).parquet(
            f"{self.folder.path}/{path}"
        )
        file_set = FileSet([path], **observation.get)
        if not file_set.rows:
            self.folder.file_system.delete(self.folder.at(path), True)
        return file_set if file_set.rows else FileSet()


def get_row_positions(df: DataFrame) -> DataFrame:
    """Return the position (`_file`, `_row`) of each row in `df`, which must have been read from a table."""
    return df.select(
        *alias_columns(_file="_metadata.file_name", _row="_metadata.row_index")
    )


def _version_path(number: int) -> str:
    return f"versions/{number:010d}"

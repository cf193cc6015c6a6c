"""Table maintenance: compaction, version rollback and listing expired files."""

from collections.abc import Iterable
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, split_part

from cdcmart.functions.columns import alias_columns, coalesce_zero
from cdcmart.sinks.table import Table, WriteConflictError, get_row_positions
from cdcmart.sinks.versions import FileSet, Version

# Number of versions between compactions. Each write adds one or two directories.
COMPACTION_INTERVAL = 16

# A directory is rewritten if it is below this size or its fraction of deleted rows exceeds the threshold.
_SMALL_FOLDER_BYTES = 32 * 2**20
_DELETED_FRACTION_THRESHOLD = 0.25


def compact(table: Table) -> Table:
    """Rewrite the whole table into full-size, strictly sorted files without tombstones."""
    compacted_files = _stage_sorted(table, table.read())
    return replace(
        table,
        version=Version(
            table.version.columns, compacted_files, notes=table.version.notes
        ),
    ).publish()


def restore(table: Table, version_number: int) -> Table:
    """Roll back to an earlier version by committing it as a new one. No data is copied."""
    return (
        replace(table, version=table.at(version_number).version)
        .draft(replaced_all=True)
        .publish()
    )


def tidy(table: Table, small_bytes: int = _SMALL_FOLDER_BYTES) -> Table:
    """Compact small or tombstone-heavy directories. Spark computes their stats; the driver collects only names."""
    content, tombstones_df = table.version.content, table.read_tombstones()
    folder = split_part("_metadata.file_path", lit("/"), lit(-2))
    file_columns = alias_columns(
        folder=folder, _file="_metadata.file_name", size="_metadata.file_size"
    )
    delete_counts_df = tombstones_df.groupBy("_file").agg(count("*").alias("dead"))
    file_stats_df = (
        table.read_paths(content.paths)
        .groupBy(*file_columns)
        .count()
        .join(delete_counts_df, "_file", "left")
    )
    needs_compaction = (F.sum("size") < small_bytes) | (
        coalesce_zero(F.sum("dead")) > _DELETED_FRACTION_THRESHOLD * F.sum("count")
    )
    folders_to_compact = {
        row.folder
        for row in file_stats_df.groupBy("folder")
        .agg(needs_compaction.alias("is_worn"))
        .filter("is_worn")
        .collect()
    }

    paths_to_compact = [
        path for path in content.paths if _get_folder_name(path) in folders_to_compact
    ]
    compacted_files = _stage_sorted(
        table, table.draft(content=FileSet(paths_to_compact)).read()
    )
    replaced_files_df = (
        get_row_positions(table.read_paths(paths_to_compact)).select("_file").distinct()
    )
    remaining_tombstones = table.stage_tombstones(
        tombstones_df.join(replaced_files_df, "_file", "left_anti")
    )
    paths = [
        *(path for path in content.paths if path not in paths_to_compact),
        *compacted_files.paths,
    ]
    content = replace(
        content, paths=paths, rows=table.row_count + remaining_tombstones.rows
    )
    return table.draft(
        content=content,
        tombstones=remaining_tombstones,
        added=FileSet(),
        removed=FileSet(),
        replaced_all=False,
    ).publish()


def compact_if_due(table: Table) -> None:
    """Compact every `COMPACTION_INTERVAL` versions or when most rows are deleted. Skip on a write conflict."""
    if table.exists and (
        table.number % COMPACTION_INTERVAL == 0
        or table.version.tombstones.rows > table.row_count
    ):
        with suppress(WriteConflictError):
            tidy(replace(table, audit=None))


def list_expired_files(table: Table, keep: int) -> list[str]:
    """List the files not referenced by the last `keep` versions. Deleting them is left to the table's owner.

    Includes orphan files from failed and conflicting writes. Excludes directories at least as recent as the
    current version, since their writes may still be committed.
    """
    if keep < 1:
        raise ValueError("at least the current version must be kept")
    committed_at = max(
        table.folder.times_of(f"versions/{table.number:010d}/*.json").values(),
        default=0,
    )
    candidate_folders = {
        name
        for name, modified_at in table.folder.times_of("data/*").items()
        if modified_at < committed_at
    }
    referenced_folders = _get_referenced_folders(
        table, range(table.number, 0, -1)[:keep]
    )
    expired_folders = (
        f"data/{name}" for name in sorted(candidate_folders - referenced_folders)
    )
    return [
        f"{table.folder.path}/{folder}/{file}"
        for folder in expired_folders
        for file in table.folder.times_of(f"{folder}/*.parquet")
    ]


def _get_referenced_folders(table: Table, version_numbers: Iterable[int]) -> set[str]:
    versions = (table.at(number).version for number in version_numbers)
    file_sets = (
        version.content + version.tombstones + version.removed for version in versions
    )
    return {_get_folder_name(path) for file_set in file_sets for path in file_set.paths}


def _get_folder_name(path: str) -> str:
    return path.split("/")[1]


def _stage_sorted(table: Table, df: DataFrame) -> FileSet:
    return replace(table, layout=replace(table.layout, ordered=True)).stage(df)

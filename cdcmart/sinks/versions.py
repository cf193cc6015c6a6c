"""Version manifests that list the files making up a table."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Self


@dataclass(frozen=True)
class FileSet:
    """A set of written files: their table-relative paths, row count and high watermark, if known."""

    paths: Sequence[str] = ()
    rows: int = 0
    newest: str | None = None

    def __add__(self, other: Self) -> Self:
        watermarks = [file_set.newest for file_set in (self, other) if file_set.rows]
        high_watermark = max(watermarks, default=None) if all(watermarks) else None
        return FileSet(
            [*self.paths, *other.paths], self.rows + other.rows, high_watermark
        )


@dataclass(frozen=True)
class Version:
    """The manifest of one table version. Its live rows are those in `content` not deleted by `tombstones`.

    added, removed: the data files and tombstone files created by this write.
    replaced_all: whether rows outside `added` and `removed` may also have changed.
    retired_columns: dropped columns that still exist in some files but are no longer read.
    notes: commit metadata that writers use to track their progress.
    """

    columns: dict[str, str] = field(default_factory=dict)
    content: FileSet = FileSet()
    tombstones: FileSet = FileSet()
    added: FileSet = FileSet()
    removed: FileSet = FileSet()
    replaced_all: bool = False
    retired_columns: Sequence[str] = ()
    notes: dict = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Self:
        values = json.loads(text)
        return cls(
            **values
            | {
                name: FileSet(**values[name])
                for name in ("content", "tombstones", "added", "removed")
            }
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

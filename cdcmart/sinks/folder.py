"""Small-file I/O on any Hadoop file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession

_DOCUMENT_FILENAME = "document.json"


class Folder:
    """A directory on a Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.file_system = self.at().getFileSystem(spark._jsc.hadoopConfiguration())

    def at(self, name: str = ""):
        """Return the Hadoop path of an entry, or of the directory itself if `name` is omitted."""
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the file system scheme."""
        return self.file_system.makeQualified(self.at()).toString()

    def has(self, name: str = "") -> bool:
        """Return whether an entry exists, or the directory itself if `name` is omitted."""
        return self.file_system.exists(self.at(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self.file_system.isFile(self.at())

    def last_entry(self, subdir: str) -> str | None:
        """Return the lexicographically last entry name in `subdir`, or None if it is missing or empty."""
        statuses = self.file_system.globStatus(self.at(f"{subdir}/*"))
        return statuses[-1].getPath().getName() if statuses else None

    def times_of(self, pattern: str) -> dict[str, int]:
        """Return the modification time of each entry matching the glob `pattern`, keyed by name."""
        statuses = self.file_system.globStatus(self.at(pattern)) or ()
        return {
            status.getPath().getName(): status.getModificationTime()
            for status in statuses
        }

    def read_document(self, name: str) -> str:
        """Read the text that `create_document` wrote under `name`."""
        stream = self.file_system.open(self.at(f"{name}/{_DOCUMENT_FILENAME}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_document(self, name: str, text: str) -> bool:
        """Atomically write `text` under `name`. Return False if another writer created it first.

        The text is written to a staging directory, which is then renamed. Unlike a file, a directory is never
        overwritten by a rename: a conflicting rename fails or nests inside the target, where readers ignore it.
        """
        fs = self.file_system
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        target_path = self.at(name)
        stream = fs.create(self.at(f"{staging_dir}/{_DOCUMENT_FILENAME}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.exists(target_path.getParent()):
            fs.mkdirs(target_path.getParent())
        return fs.rename(self.at(staging_dir), target_path) and not self.has(
            f"{name}/{staging_dir}"
        )

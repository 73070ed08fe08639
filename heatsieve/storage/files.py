"""Directory operations missing from the DataFrame API, for any Hadoop file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Methods take entry names relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def is_local(self) -> bool:
        """Whether the directory is on the local file system."""
        return self._system.getUri().getScheme() == "file"

    def subfolder(self, name: str) -> str:
        """Create a subdirectory if it does not exist, and return its path."""
        self._system.mkdirs(self._entry(name))
        return self / name

    def create_temporary(self, prefix: str) -> str:
        """Create a unique subdirectory that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self._system.mkdirs(self._entry(name))
        self._system.deleteOnExit(self._entry(name))
        return self / name

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._system.exists(self._entry(name))

    def size(self, name: str) -> int:
        """Return the entry's total size in bytes, including nested files."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those Spark's readers treat as hidden."""
        dir_path = self._hadoop_path(self.path)
        if not self._system.exists(dir_path):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(dir_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move(self, name: str, target: str) -> None:
        """Move an entry to the path `target`, which must not already exist."""
        destination = self._hadoop_path(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        if not self._system.rename(self._entry(name), destination):
            raise OSError(f"could not move {self / name} to {target}")

    def draft(self) -> StagedEntry:
        """Return a staged entry that stays hidden from readers until it is published."""
        return StagedEntry(self)

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> StagedEntry:
        """Write a small text file atomically. The file must not already exist."""
        staged_entry = self.draft()
        stream = self._system.create(self._entry(staged_entry.name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staged_entry.publish(name)
        return staged_entry

    def _entry(self, name: str):
        return self._hadoop_path(self / name)


class StagedEntry:
    """A file or directory written under a unique hidden name, then published by renaming it.

    Entries can only be deleted through this handle, so a run can only delete its own output.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self.name = f"_draft-{uuid4().hex}"

    @property
    def path(self) -> str:
        """The entry's current path."""
        return self._folder / self.name

    def publish(self, name: str) -> None:
        """Make the entry visible to readers as `name`, which must not already exist."""
        self._folder.move(self.name, self._folder / name)
        self.name = name

    def discard(self) -> None:
        """Delete the entry."""
        self._folder._system.delete(self._folder._entry(self.name), True)

    def discard_within(self, name: str) -> None:
        """Delete a subdirectory that was written as part of the entry."""
        self._folder._system.delete(self._folder._entry(f"{self.name}/{name}"), True)

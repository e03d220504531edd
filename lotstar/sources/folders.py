"""Metadata operations on any Hadoop-compatible file system. Table data is never read or written here."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

_HIDDEN_FILE_GLOB = "{[_.]*,*._COPYING_}"
_MARKER_SUFFIXES = ("/_SUCCESS", ".crc")


class Folder:
    """A folder on a Hadoop-compatible file system. The folder does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._to_path(str(path))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the folder is only accessible through Hadoop."""
        uri = self._to_path(self.path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._files.globStatus(self._child(pattern)) or ())

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [
            match.getPath().getName()
            for match in self._files.globStatus(self._child(pattern)) or ()
        ]

    def hidden_files(self) -> list[str]:
        """Recursively list the paths of files that Spark's readers ignore, excluding `_SUCCESS` and checksum files."""
        hidden_paths, glob_prefix = set(), ""
        while not glob_prefix or self.count(f"{glob_prefix}*"):
            hidden_paths.update(
                self._files_in(
                    self._files.globStatus(self._child(glob_prefix + _HIDDEN_FILE_GLOB))
                    or ()
                )
            )
            glob_prefix += "*/"
        return sorted(
            path for path in hidden_paths if not path.endswith(_MARKER_SUFFIXES)
        )

    def last(self, pattern: str) -> str | None:
        """Return the name of the last matching entry in sort order, or None if nothing matches."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically, so that readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, raising FileExistsError if the target already exists."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(self / new_name)

    def _files_in(self, entries, inside_hidden: bool = False) -> Iterator[str]:
        """Recursively yield file paths from hidden entries. Partition names such as `_day=1` do not count as hidden."""
        for entry in entries:
            path = entry.getPath()
            if (
                not inside_hidden
                and path.getName().startswith("_")
                and "=" in path.getName()
            ):
                continue
            if entry.isDirectory():
                yield from self._files_in(
                    self._files.listStatus(path), inside_hidden=True
                )
            else:
                yield path.toUri().toString()

    def _child(self, name: str):
        return self._to_path(self / name)


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder that is deleted on application exit unless it is discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._to_path(self.path))
        self._files.deleteOnExit(self._to_path(self.path))

    def discard(self) -> None:
        self._files.cancelDeleteOnExit(self._to_path(self.path))
        self._files.delete(self._to_path(self.path), True)

"""File operations that Spark does not expose, using the Hadoop FileSystem API to work on any supported storage."""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """File metadata from a directory listing."""

    name: str
    size: int
    modified: int


class Folder:
    """A folder on a file system accessible to Spark. Names and glob patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, which resolves to the same location in every application."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._fs.exists(self._hadoop_path(self / name))

    def names(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in sorted order."""
        return [_relative_name(status, pattern) for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, or None if nothing matches."""
        matches = self._glob(pattern)
        return _relative_name(matches[-1], pattern) if matches else None

    def files(self) -> list[FileInfo]:
        """List all files recursively, sorted by relative path. Return an empty list if the folder does not exist."""
        file_infos = []
        pending_dirs = [""] if self._fs.exists(self._hadoop_path(self.path)) else []
        while pending_dirs:
            prefix = pending_dirs.pop()
            for status in self._fs.listStatus(self._hadoop_path(self / prefix)):
                name = prefix + status.getPath().getName()
                if status.isDirectory():
                    pending_dirs.append(f"{name}/")
                else:
                    file_infos.append(
                        FileInfo(name, status.getLen(), status.getModificationTime())
                    )
        return sorted(file_infos)

    def read_text(self, name: str) -> str:
        """Read the full contents of a small text file."""
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.pending"
        stream = self._fs.create(self._hadoop_path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old: str, new: str) -> None:
        """Rename a file, raising ``FileExistsError`` if the destination exists or the rename fails."""
        if self.exists(new) or not self._fs.rename(
            self._hadoop_path(self / old), self._hadoop_path(self / new)
        ):
            raise FileExistsError(self / new)

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Return a handle to a uniquely named subfolder without creating it."""
        name = f"{prefix}{uuid4().hex}"
        return OwnFolder(name, self / name, self._fs, self._hadoop_path(self / name))

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._hadoop_path(self / pattern)) or []


class OwnFolder:
    """A folder created and owned by the current run. The library never deletes any other folder."""

    def __init__(self, name: str, path: str, fs, hadoop_path):
        self.name, self.path = name, path
        self._fs, self._hadoop_path = fs, hadoop_path

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._fs.delete(self._hadoop_path, True)


def _relative_name(status, pattern: str) -> str:
    depth = pattern.count("/") + 1
    return "/".join(status.getPath().toString().split("/")[-depth:])

"""Directory and small text file operations on any storage supported by Hadoop's FileSystem API."""

import uuid

from pyspark.sql import SparkSession

# Codec for large tables. They consist mostly of IDs, which Snappy compresses poorly.
HIGH_COMPRESSION_CODEC = "zstd"


class FileSystemClient:
    """Client for the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._temporary = []

    def absolute(self, path: str) -> str:
        """Return the fully qualified URI, which resolves identically in every process."""
        return self._system.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = f"{parent}/balcao-{uuid.uuid4().hex}"
        path = self._path(temp_dir)
        self._system.mkdirs(path)
        self._system.deleteOnExit(path)
        self._temporary.append(path)
        return temp_dir

    def remove_temporary_folders(self) -> None:
        """Delete the temporary directories created by this instance without waiting for exit."""
        while self._temporary:
            path = self._temporary.pop()
            self._system.delete(path, True)
            self._system.cancelDeleteOnExit(path)

    def names_in(self, path: str) -> list[str]:
        """List the file and subdirectory names in a directory, non-recursively."""
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(path))
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob pattern, or None."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, atomically if the file system supports atomic renames.

        Raises:
            FileExistsError: The target already exists or the rename fails.
        """
        path = self._path(target)
        if self._system.exists(path) or not self._system.rename(
            self._path(source), path
        ):
            raise FileExistsError(target)

    def read(self, path: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it.

        Raises:
            FileExistsError: The path already exists.
        """
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

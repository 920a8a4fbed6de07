"""File system operations not covered by Spark's readers and writers.

They use the session's Hadoop configuration, so every location that Spark can read (HDFS,
an object store, a local folder) works the same way.
"""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A location on any file system that the Spark session can access."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(str(location))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._fs.makeQualified(root).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self) -> bool:
        """Return whether anything exists at the location, which may be a glob pattern."""
        return bool(self._fs.globStatus(self._new_path(self.location)))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern, in ascending order."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def files(self, pattern: str) -> list[tuple[str, int, int]]:
        """List the path, modification time (ms) and size (bytes) of each matching file."""
        return [
            (entry.getPath().toString(), entry.getModificationTime(), entry.getLen())
            for entry in self._matches(pattern)
            if entry.isFile()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of :meth:`names`, if any, without fetching the others from the JVM."""
        entries = self._matches(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> "OwnPath | None":
        """Create a text file atomically. Return None if the name already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.pending")
        target = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.exists(target) and self._fs.rename(temp_path, target):
            return OwnPath(name, self.path(name), self._fs, target)
        self._fs.delete(temp_path, False)
        return None

    def copy(self, name: str, new_name: str) -> None:
        file_util = self._jvm.org.apache.hadoop.fs.FileUtil
        source = self._child(name)
        target = self._child(new_name)
        file_util.copy(
            self._fs, source, self._fs, target, False, False, self._fs.getConf()
        )

    def rename(self, name: str, new_name: str) -> None:
        if self.names(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"can't rename {self.path(name)} to {new_name}")

    def new_subfolder(self, prefix: str) -> "OwnPath":
        """Return a uniquely named subfolder path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        return OwnPath(name, self.path(name), self._fs, self._child(name))

    def _child(self, name: str):
        return self._new_path(self.path(name))

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []


class OwnPath:
    """A file or folder created by this run. The library never deletes any other path."""

    def __init__(self, name: str, location: str, file_system, hadoop_path):
        self.name = name
        self.location = location
        self._fs = file_system
        self._path = hadoop_path

    def remove(self) -> bool:
        """Delete the path recursively and return whether anything was removed."""
        removed = self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
        return removed

    def remove_on_exit(self) -> None:
        """Create the folder now and register it for deletion when the Spark application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

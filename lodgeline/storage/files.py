"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from lodgeline.errors import LodgelineError


class Folder:
    """A directory on local disk, HDFS or an object store, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        self._new_array = spark.sparkContext._gateway.new_array
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def address(self) -> str:
        """Return the directory's fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._system.exists(self._at(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it doesn't exist."""
        if not self.has(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._at(subdir))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a small file atomically by renaming a temporary file. Return False if the target already exists."""
        target_path = self._at(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        return not self._system.exists(target_path) and self._system.rename(
            temp_path, target_path
        )


class TemporaryFolder(Folder):
    """A new, uniquely named directory under `parent`, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def put_in_place(self, name: str, target_path: str) -> None:
        """Atomically replace the file at `target_path` with the named file from this directory."""
        source = self._at(name)
        destination = self._hadoop_path(target_path)
        if self._system.isDirectory(destination):
            raise LodgelineError(
                f"{target_path} is a folder, where a file is to be published."
            )
        # A plain rename overwrites on local disk, but HDFS requires the explicit OVERWRITE option.
        if not self._system.rename(source, destination):
            options = self._new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            file_context = self._hadoop.FileContext.getFileContext(
                self._system.getUri(), self._system.getConf()
            )
            file_context.rename(source, destination, options)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)

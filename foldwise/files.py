"""Small-file I/O on any Hadoop-compatible file system, such as HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory of small files, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _file(self, name: str):
        return self._new_path(self._path, name)

    def __contains__(self, name: str) -> bool:
        return self._system.exists(self._file(name))

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of a file."""
        return self._system.makeQualified(self._file(name)).toString()

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self._system.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def read(self, name: str) -> bytes:
        """Read the entire contents of a file."""
        stream = self._system.open(self._file(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Write to a temporary file, then rename it to ``name`` once the write is complete."""
        temp_path = self._file(f"{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._file(name)):
            raise OSError(f"could not create {self.uri(name)}")

    def create_folder(self, name: str) -> None:
        """Create a subdirectory if it does not already exist."""
        self._system.mkdirs(self._file(name))

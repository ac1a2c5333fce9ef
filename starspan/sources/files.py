"""Hadoop file system helpers for operations that the DataFrame API does not provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or local disk, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._to_path(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self._file_system.exists(self._location):
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        ]

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._file_system.open(self._to_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_columns(self, name: str) -> list[str]:
        """Read the column names from a Parquet file's footer."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        path = self._to_path(f"{self.path}/{name}")
        file = parquet.util.HadoopInputFile.fromPath(path, self._file_system.getConf())
        with closing(parquet.ParquetFileReader.open(file)) as reader:
            return [
                field.getName()
                for field in reader.getFileMetaData().getSchema().getFields()
            ]

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically, or raise `FileExistsError` if it already exists."""
        target_path = self._to_path(self._location, name)
        temp_path = self._to_path(self._location, f".{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")


class ManagedFolder(Folder):
    """A new, uniquely named subfolder. The library never deletes anything outside these folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._location)

    def remove(self, name: str) -> None:
        """Recursively delete an entry written by the folder's owner."""
        self._file_system.delete(self._to_path(f"{self.path}/{name}"), True)


class TemporaryFolder(ManagedFolder):
    """A `ManagedFolder` that is deleted when its ``with`` block exits."""

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self._file_system.delete(self._location, True)

"""Access to small metadata files on any file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.getFileStatus(path).isFile()

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. Fails if the destination exists."""
        (fs, path), (_, destination) = self._resolve(), target._resolve()
        if fs.exists(destination) or not fs.rename(path, destination):
            raise FileExistsError(
                f"{target} was written by another job in the meantime"
            )

    def delete(self) -> None:
        """Delete recursively. Use only on scratch directories created by this process."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. Fails if it already exists."""
        temp_file = Location(self.spark, f"{self}.draft-{uuid.uuid4().hex}")
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

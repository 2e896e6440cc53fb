"""Small-file I/O and directory listing on any Hadoop file system (local, HDFS, S3 and so on)."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder on the session's Hadoop file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(path)
        self._fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(jvm_path)
        self.path = self._location.toString()

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries as Spark does."""
        if not self._fs.exists(self._location):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._fs.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file via a temp file and rename, so readers never see a partial write."""
        target_path = self._entry(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_{target_path.getName()}.draft"
        )
        stream = self._fs.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._fs.rename(temp_path, target_path):
            raise OSError(f"Could not create {self.path}/{name}.")

    def make(self, name: str) -> ManagedFolder:
        """Create a subfolder, raising ``FileExistsError`` if it already exists."""
        return ManagedFolder(self._spark, f"{self.path}/{name}")


class ManagedFolder(Folder):
    """A folder created and owned by this instance. Only managed folders can be removed."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._fs.exists(self._location):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._location)

    def remove_at_exit(self) -> None:
        """Mark the folder for removal when the application exits."""
        self._fs.deleteOnExit(self._location)

    def remove(self) -> None:
        """Recursively remove the folder and its contents."""
        self._fs.cancelDeleteOnExit(self._location)
        self._fs.delete(self._location, True)

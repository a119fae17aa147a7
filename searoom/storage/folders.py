"""Folder and small-file operations on any file system accessible to the Spark session."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def plain_path(self) -> str:
        """The path without its scheme if it is local, for use by other programs."""
        return self.path.removeprefix("file:")

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._new_path(self._path, name))

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)
        return self

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        path = self._new_path(self._path, subfolder)
        if not self._files.exists(path):
            return []
        entries = self._files.listStatus(path)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry to another folder on the same file system. The destination entry must not exist."""
        source, destination = (
            self._new_path(folder._path, name) for folder in (self, target.create())
        )
        if self._files.exists(destination) or not self._files.rename(
            source, destination
        ):
            raise OSError(f"{self.path}/{name} could not be moved to {target.path}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str = "") -> None:
        """Atomically create a small UTF-8 file. Raise FileExistsError if it already exists."""
        temp_path = self._new_path(self._path, f".{uuid4().hex}.draft")
        target_path = self._new_path(self._path, name)
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted when the application exits."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

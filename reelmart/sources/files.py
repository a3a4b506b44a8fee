"""Small-file operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Names are paths relative to the folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        self._own_names: set[str] = set()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def locate(self, name: str) -> str:
        return f"{self.path}/{name}"

    def matches(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern, sorted."""
        statuses = self._fs.globStatus(self._path(pattern)) or ()
        return [status.getPath().getName() for status in statuses]

    def last_match(self, pattern: str) -> str | None:
        """Return the last result of `matches`, if any, without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def size(self, name: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Like `create_text`, but via a temporary file so readers never see a partial write."""
        temp_name = f"{name}.{uuid4().hex}.pending"
        self.create_text(temp_name, text)
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        target = self._path(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path(name), target):
            raise FileExistsError(f"cannot rename {self.locate(name)} to {new_name}")

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._path(name))

    def new_name(self, prefix: str) -> str:
        """Generate and register a random subfolder name. Only registered folders can be deleted."""
        name = f"{prefix}{uuid4().hex}"
        self._own_names.add(name)
        return name

    def remove_if_own(self, name: str) -> bool:
        """Delete a folder if this instance's `new_name` registered it or one of its ancestors.

        Return whether the delete was issued.
        """
        path = PurePosixPath(name)
        if ".." in path.parts or self._own_names.isdisjoint(
            map(str, (path, *path.parents))
        ):
            return False
        self._fs.delete(self._path(name), True)
        return True

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a randomly named subfolder, yield its path and delete it recursively on exit."""
        name = self.new_name("run-")
        self.make(name)
        try:
            yield self.locate(name)
        finally:
            self.remove_if_own(name)

    def _path(self, name: str) -> JavaObject:
        return self._hadoop_path(self.locate(name))

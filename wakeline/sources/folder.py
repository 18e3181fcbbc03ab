"""Directory operations using the Hadoop FileSystem API, so that paths resolve the same way as in Spark."""

import time
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to Spark. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, in the form Spark reports for input files."""
        return self._files.makeQualified(self._location).toUri().toString().rstrip("/")

    @property
    def pattern(self) -> str:
        """A glob matching only this directory. Given a glob, a file stream waits for the directory to appear."""
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{slash}{{{name}}}"

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self, prefix: str = "", *, with_empty: bool = True) -> list[str]:
        """Return sorted entry names starting with `prefix`, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._location)
        entry_names = (
            entry.getPath().getName()
            for entry in entries
            if with_empty or entry.getLen()
        )
        return sorted(
            name
            for name in entry_names
            if name.startswith(prefix) and name[0] not in "._"
        )

    def create(self) -> "Folder":
        try:
            created = self._files.mkdirs(self._location)
        except Py4JJavaError as error:
            raise OSError(
                f"cannot write to folder {self.path}: {error.java_exception.getMessage()}"
            ) from None
        if not created:
            raise OSError(f"cannot write to folder {self.path}")
        return self

    def temporary_child(self, name: str) -> "Folder":
        """Create a new subdirectory that is deleted when the application exits."""
        child = self.child(name)
        if child.exists():
            raise FileExistsError(child.path)
        child.create()
        self._files.deleteOnExit(child._location)
        return child

    def owned_child(self, prefix: str) -> "OwnedFolder":
        """Return a uniquely named subdirectory that the caller can safely delete."""
        return OwnedFolder(self.spark, self.path_of(f"{prefix}-{uuid.uuid4().hex}"))

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        source = self.child(name)
        destination = target.child(new_name)
        if not self._files.rename(source._location, destination._location):
            raise OSError(f"cannot move {source.path} to {destination.path}")

    def publish(
        self, name: str, write_fn: Callable[[str], None], *, in_order: bool = False
    ) -> None:
        """Atomically commit the subdirectory `name`. Do nothing if it already exists.

        `write_fn` writes to a hidden staging directory, which is then renamed. The rename is atomic on HDFS,
        local disks and stores with a hierarchical namespace. With `in_order`, modification times are set in file
        name order, so a rate-limited stream reads the files in that order.
        """
        if self.child(name).exists():
            return
        staging_name = f"_writing-{uuid.uuid4().hex}"
        write_fn(self.path_of(staging_name))
        if in_order:
            self.child(staging_name)._date_by_name()
        self.move(staging_name, self, name)

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        staging_name = f"_writing-{uuid.uuid4().hex}"
        stream = self._files.create(self.child(staging_name)._location, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(staging_name, self, name)

    def read_note(self, name: str) -> str:
        stream = self._files.open(self.child(name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _date_by_name(self) -> None:
        names = self.names()
        now_ms = int(time.time() * 1000)
        for mtime_ms, name in enumerate(names, start=now_ms - len(names)):
            self._files.setTimes(self.child(name)._location, mtime_ms, -1)


class OwnedFolder(Folder):
    """A directory named and created by the current run. Only owned directories support deletion."""

    def remove(self) -> None:
        self._files.delete(self._location, True)

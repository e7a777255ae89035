"""Path utilities and small-file I/O for any file system that Spark can write to."""

from __future__ import annotations

import re
import uuid
from functools import cached_property

from py4j.java_gateway import JavaClass
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path. Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def path_of(file_url: Column) -> Column:
    """Decode a file URL reported by a scan into a path. Plus signs are literal and are not decoded as spaces."""
    return F.url_decode(F.replace(file_url, F.lit("+"), F.lit("%2B")))


class Location:
    """A file or directory accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._classes: dict[str, JavaClass] = {}

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        child = Location(self._spark, f"{self._text}/{name}")
        child._classes, child._file_system = self._classes, self._file_system
        return child

    def uri(self) -> str:
        """Return the URI, qualified with the session's default scheme and host if needed, for use outside Spark."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM so the listing takes a few Py4J calls in total instead of a few per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._path)
        )
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def visible_names(self) -> list[str]:
        """Return the entry names, excluding the hidden ones that readers skip."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        parent = self._text.rpartition("/")[0]
        statuses = self._file_system.globStatus(self._path) or []
        return [
            re.sub(r"\\(.)", r"\1", parent) + "/" + status.getPath().getName()
            for status in statuses
        ]

    def move_to(self, target: Location) -> None:
        """Move this file or directory to an unused path. Succeeds if a concurrent job has already made the move."""
        parent = target._path.getParent()
        if not self._file_system.exists(parent):
            self._file_system.mkdirs(parent)
        rename_error = None
        try:
            if not target.exists() and self._file_system.rename(
                self._path, target._path
            ):
                return
        except Py4JJavaError as error:
            rename_error = error
        if self.exists() or not target.exists():
            raise OSError(f"cannot move {self} to {target}") from rename_error

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: str) -> None:
        """Atomically create a file in this directory. Raise `FileExistsError` if it already exists."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if target.exists() or not self._file_system.rename(
            temp_file._path, target._path
        ):
            self._file_system.delete(temp_file._path, False)
            raise (
                FileExistsError(str(target))
                if target.exists()
                else OSError(f"cannot create {target}")
            )

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Return a uniquely named subdirectory location."""
        return ManagedFolder(self, prefix)

    def _java(self, name: str) -> JavaClass:
        if name not in self._classes:
            self._classes[name] = getattr(self._spark.sparkContext._jvm, name)
        return self._classes[name]

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(
            self._spark.sparkContext._jsc.hadoopConfiguration()
        )


class ManagedFolder(Location):
    """A uniquely named directory owned by this run, and therefore the only kind that the library deletes."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent._spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

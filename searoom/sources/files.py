"""File utilities built on the Hadoop FileSystem API, for local, HDFS and object store paths."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

_PARALLEL_REQUESTS = 16
_GLOB_METACHARACTERS = re.compile(r"[\[\]{}*?]")


class Location:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._fs.listStatus(self._hadoop_path)
        return sorted(entries[i].getPath().getName() for i in range(len(entries)))

    def size_and_time(self) -> tuple[int, int]:
        """Return the file size in bytes and the modification time in epoch milliseconds."""
        status = self._fs.getFileStatus(self._hadoop_path)
        return status.getLen(), status.getModificationTime()

    def first_line(self, verbatim: bool = False) -> str:
        """Return the first line of a UTF-8 file, or an empty string if the file is empty.

        Unless ``verbatim`` is set, strip any byte order mark and also stop at a carriage return.
        """
        stream = self._fs.open(self._hadoop_path)
        try:
            scanner = getattr(self.spark._jvm, "java.util.Scanner")(stream, "UTF-8")
            line = (
                scanner.findWithinHorizon(r"[^\n]*" if verbatim else r"[^\r\n]*", 0)
                or ""
            )
        finally:
            stream.close()
        return line if verbatim else line.removeprefix("\ufeff")

    def create(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._fs.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")


class ManagedDirectory(Location):
    """A directory created by the current run. The library never deletes any other path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)


def to_uri(path: str) -> str:
    """Percent-encode a scheme-qualified path to match the URIs from ``DataFrame.inputFiles``."""
    return quote(path, safe="/:=@,+")


def to_escaped_glob(uri: str) -> str:
    """Decode a URI and escape glob metacharacters so that Spark reads exactly that file."""
    return _GLOB_METACHARACTERS.sub(r"\\\g<0>", unquote(uri))


def map_files(
    spark: SparkSession, uris: Iterable[str], func: Callable[[Location], object]
) -> dict[str, object]:
    """Apply a lightweight ``func`` to files concurrently; return results keyed and sorted by URI."""
    uris = sorted(uris)
    files = [Location(spark, unquote(uri)) for uri in uris]
    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        return dict(zip(uris, pool.map(func, files), strict=True))

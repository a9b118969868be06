"""File and directory utilities that work across storage backends."""

import re
import uuid
from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession


class MetadataFolder:
    """A directory of small, immutable text files."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._new_path(path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def names(self) -> list[str]:
        """Return the sorted names of published files, or an empty list if the folder is missing."""
        if not self._files.exists(self._folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._folder)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._new_path(self._folder, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._new_path(self._folder, name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


def list_files(spark: SparkSession, folder: str, pattern: str) -> dict[str, str]:
    """Recursively list matching files, including empty ones, as a map of URI to relative path."""
    filesystem, location = _hadoop_path(spark, folder)
    if not filesystem.exists(location):
        return {}
    root = filesystem.makeQualified(location).toUri().toString()
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    uris = reader.text(literal_path(root)).inputFiles()
    return {
        uri: uri_to_path(uri).removeprefix(f"{uri_to_path(root).rstrip('/')}/")
        for uri in uris
    }


def uri_to_path(uri: str) -> str:
    """Return the percent-decoded path of a URI, without its scheme or host."""
    return unquote(urlsplit(uri).path)


def literal_path(uri: str) -> str:
    """Decode a URI and escape glob characters so that Spark readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def resolve_arrow_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (not percent-encoded) to a PyArrow filesystem and path."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return fs.FileSystem.from_uri(path)


class OwnedFolderRegistry:
    """Registry of folders written by this process, which are the only ones it may delete."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def add(self, path: str) -> None:
        self._paths.add(path)

    def remove_if_own(self, spark: SparkSession, path: str) -> None:
        if path in self._paths:
            filesystem, location = _hadoop_path(spark, path)
            filesystem.delete(location, True)
            self._paths.discard(path)


def _hadoop_path(spark: SparkSession, path: str) -> tuple:
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location

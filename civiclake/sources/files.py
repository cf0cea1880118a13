"""Metadata operations on any file system that Spark can read: local, HDFS or an object store."""

import copy
import json
import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

from pyspark.sql import SparkSession

# Skips the _SUCCESS marker. Use for folders that are only read after the write has returned.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_PARALLEL_READS = 16


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Read only the first line of each text file, decompressing if needed."""
    path_class, reader_class, text_class, codec_factory_class = (
        getattr(spark._jvm, f"org.apache.hadoop.{name}")
        for name in (
            "fs.Path",
            "util.LineReader",
            "io.Text",
            "io.compress.CompressionCodecFactory",
        )
    )
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    codec_factory = codec_factory_class(hadoop_conf)

    def read_first_line(file_path: str) -> str:
        path, line = path_class(file_path), text_class()
        codec = codec_factory.getCodec(path)
        stream = path.getFileSystem(hadoop_conf).open(path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            reader_class(stream, b"\n").readLine(line)
        finally:
            stream.close()
        return line.toString()

    with ThreadPoolExecutor(_PARALLEL_READS) as pool:
        return list(pool.map(read_first_line, paths))


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._at("").getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def subfolder(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base name of every path that matches a glob pattern, in path order."""
        statuses = self._fs.globStatus(self._at(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names` without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._at(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def make_folder(self, name: str) -> None:
        self._fs.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file. Fails if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Fails if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"Cannot move {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Permanently delete a subfolder. Callers must only pass one they have just created."""
        if not self._fs.delete(self._at(name), True):
            raise OSError(f"Cannot delete {name} in {self.path}")


class JsonLog:
    """A log of immutable JSON documents numbered from 1, each committed atomically by a rename."""

    def __init__(self, folder: Folder):
        self.path = folder.path
        self._folder = folder
        self._read_text = lru_cache(maxsize=8)(folder.read_text)

    def last_number(self) -> int:
        """Return the number of the latest document, or 0 if the log is empty."""
        name = self._folder.last_name("[0-9]*.json")
        return int(name.removesuffix(".json")) if name else 0

    def get(self, number: int) -> dict:
        return json.loads(self._read_text(self._name(number)))

    def put(self, number: int, document: dict) -> None:
        """Add a document. Fails if a concurrent writer has already committed that number."""
        temp_name = f".pending-{uuid.uuid4().hex}"
        self._folder.write_text(temp_name, json.dumps(document))
        self._folder.move(temp_name, self._name(number))

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"

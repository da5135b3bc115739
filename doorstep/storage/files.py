"""Small-file I/O through the Hadoop FileSystem API, supporting HDFS, object storage and local paths."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def is_directory(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.getFileStatus(path).isDirectory()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it doesn't exist."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def find_last_filename(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last file matching a glob, without fetching the other matches from the JVM."""
    fs, path = _resolve(spark, pattern)
    matches = fs.globStatus(path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_json(spark: SparkSession, file: str) -> Any:
    fs, path = _resolve(spark, file)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, file: str, content: Any) -> None:
    """Create a JSON file atomically. An existing file is never overwritten."""
    fs, path = _resolve(spark, file)
    _, temp_path = _resolve(
        spark, f"{file.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{file} was created by another writer")


class TemporaryDirectory:
    """A new, uniquely named directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.location = f"{parent}/doorstep-{uuid.uuid4().hex}"
        self._system, self._path = _resolve(spark, self.location)
        if not self._system.mkdirs(self._path):
            raise OSError(f"cannot create {self.location}")
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

"""Utilities for small text files on any Hadoop-compatible file system configured in Spark."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

from cauriflow.errors import ConcurrentRunError


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on the local file system rather than HDFS or an object store."""
    return resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_if_absent(spark: SparkSession, source: str, target: str) -> bool:
    """Move a fully written file or folder unless the target exists. Return whether it moved."""
    fs, target_path = resolve_hadoop_path(spark, target)
    return not fs.exists(target_path) and fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move any Spark data files remaining in `source` to `target`."""
    make_folder(spark, target)
    for name in list_names(spark, source):
        is_data_file = not name.startswith(("_", "."))
        if is_data_file and not move_if_absent(
            spark, f"{source}/{name}", f"{target}/{name}"
        ):
            raise OSError(f"{source}/{name} cannot be moved to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode("utf-8"))


class VersionedDocument:
    """A JSON document stored as one numbered file per revision; the highest number is current.

    Revisions are published by rename, so readers never see a partial write. Writes use optimistic
    concurrency control: a writer passes its base revision and fails if the next one already exists.
    """

    _NAME = re.compile(r"\d{10}\.json")

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._last_seen = 0

    def _path(self, revision: int) -> str:
        return f"{self._folder}/{revision:010d}.json"

    def _last_listed(self) -> int:
        names = filter(self._NAME.fullmatch, list_names(self._spark, self._folder))
        return max((int(name.removesuffix(".json")) for name in names), default=0)

    def read(self) -> tuple[int, dict[str, Any]]:
        """Return the current revision number and content. Revision 0 is the empty document."""
        revision = self._last_seen or self._last_listed()
        while exists(self._spark, self._path(revision + 1)):
            revision += 1
        self._last_seen = revision
        if not revision:
            return 0, {}
        return revision, json.loads(read_text(self._spark, self._path(revision)))

    def write(self, content: dict[str, Any], after: int) -> int:
        """Write the revision that follows `after` and return its number."""
        temp_path = f"{self._folder}/draft-{uuid.uuid4().hex}"
        write_text(
            self._spark, temp_path, json.dumps(content, ensure_ascii=False, indent=2)
        )
        if not move_if_absent(self._spark, temp_path, self._path(after + 1)):
            raise ConcurrentRunError(f"another run has changed {self._folder}")
        return after + 1

"""Manage small metadata files on any Hadoop file system available to the Spark session."""

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def _to_hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = _to_hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the path or glob pattern."""
    fs, hadoop_path = resolve_filesystem(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file, rather than a directory or glob pattern."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_filesystem(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    fs, target_path = resolve_filesystem(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not (
        fs.mkdirs(target_path.getParent())
        and fs.rename(_to_hadoop_path(spark, source), target_path)
    ):
        raise OSError(f"could not rename {source} to {target}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file, or return ``None`` if it doesn't exist."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a new JSON file atomically by renaming a temporary file, so readers never see a partial write."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = _to_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(value, indent=1).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


class Journal:
    """An append-only log of numbered JSON entries in a directory. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def numbers(self) -> list[int]:
        """Return all entry numbers in ascending order."""
        names = list_names(self.spark, self.folder)
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def last_number(self) -> int:
        """Return the highest entry number, or -1 if the journal is empty."""
        return max(self.numbers(), default=-1)

    def last(self) -> dict:
        """Return the highest-numbered entry, or an empty dict if the journal is empty."""
        return read_json(self.spark, self._file(self.last_number())) or {}

    def latest_first(self) -> Iterator[dict]:
        """Lazily read all entries, latest first."""
        return (
            read_json(self.spark, self._file(number))
            for number in reversed(self.numbers())
        )

    def add(self, entry: dict, number: int | None = None) -> None:
        """Append an entry, using the next entry number by default."""
        write_json(
            self.spark,
            self._file(self.last_number() + 1 if number is None else number),
            entry,
        )

    def _file(self, number: int) -> str:
        return f"{self.folder}/{number:019d}.json"

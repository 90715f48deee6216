"""Versioned Parquet storage in which only committed versions are visible to readers.

Each write goes to a new subfolder and is committed once Spark adds its _SUCCESS marker, so a
failed write cannot corrupt existing data. Superseded subfolders are deleted if this process wrote
them. Those from earlier runs are only listed, for a retention job to clean up. Each folder
supports a single writer at a time.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

from patronmart.sinks.files import exists, list_folder, remove_own_folder

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-(\d+)-(.+)")
_written_by_process: set[str] = set()


class Version(NamedTuple):
    number: int
    attempt: int
    label: str
    path: str


class VersionedFolder(ABC):
    """Base class for listing and writing versions; subclasses define how they form a table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for version in self._attempts():
            if exists(self.spark, f"{version.path}/_SUCCESS"):
                yield version

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.versions(), None)

    def next_number(self) -> int:
        current = self.current()
        return current.number + 1 if current else 0

    @abstractmethod
    def superseded(self) -> list[str]:
        """Return the paths of version subfolders that are no longer needed."""

    def _expire(self) -> None:
        for path in _written_by_process.intersection(self.superseded()):
            remove_own_folder(self.spark, path)
            _written_by_process.remove(path)

    def _attempts(self) -> list[Version]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch, list_folder(self.spark, self.path)
        )
        attempts = [
            Version(int(m[1]), int(m[2]), m[3], f"{self.path}/{m[0]}")
            for m in matches
            if m
        ]
        return sorted(attempts, reverse=True)

    def _write(self, writer: DataFrameWriter, number: int, label: str) -> str:
        attempts = [
            version.attempt for version in self._attempts() if version.number == number
        ]
        path = f"{self.path}/v{number:08d}-{max(attempts, default=0) + 1}-{label}"
        _written_by_process.add(path)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(path, mode="errorifexists")
        return path

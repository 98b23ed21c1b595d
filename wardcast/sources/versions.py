"""Versioned outputs with atomic commits.

A job writes its tables to a new numbered folder under the output location, then commits it with a
success marker. Readers use the latest committed version. A rerun therefore replaces all tables
atomically, and a failed run leaves the previous output intact::

    report/000001-full-5d41402a/{comparison,roc_points,...,_SUCCESS}
    report/000002-full-7b52009b/{comparison,roc_points,...,_SUCCESS}

Commits do not rely on renames, so they are also atomic on object stores. Each location supports
only one writer at a time.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Container, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardcast.errors import SourceError
from wardcast.scratch import get_file_system, new_output_folder
from wardcast.session import run_concurrently

log = logging.getLogger(__name__)

FULL = "full"
_SUCCESS_MARKER = "_SUCCESS"
_VERSION_FOLDER_PATTERN = re.compile(r"/(?P<number>\d+)-(?P<kind>[a-z]+)-[0-9a-f]{8}$")


@dataclass(frozen=True)
class Version:
    """One version of an output: a set of named Parquet tables, each in its own folder."""

    spark: SparkSession
    location: str
    number: int
    kind: str

    def path(self, name: str) -> str:
        """Return the path of the named table or file in this version."""
        return f"{self.location}/{name}"

    def names(self) -> list[str]:
        """Return the sorted names of this version's subfolders."""
        fs, path = get_file_system(self.spark, self.location)
        subfolders = [entry for entry in fs.listStatus(path) if entry.isDirectory()]
        return sorted(subfolder.getPath().getName() for subfolder in subfolders)

    def size(self) -> int:
        """Return the total size of this version in bytes."""
        fs, path = get_file_system(self.spark, self.location)
        return fs.getContentSummary(path).getLength()

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the named table. Passing ``schema`` avoids a schema inference job."""
        return self.spark.read.load(self.path(name), "parquet", schema)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back, so downstream steps do not recompute it."""
        df.write.partitionBy(*partition_by).parquet(self.path(name))
        return self.read(name, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        write_tasks = {
            name: partial(self.write, name, df) for name, df in tables.items()
        }
        return run_concurrently(self.spark, write_tasks)


class VersionedFolder:
    """Manages the versions stored at one output location."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._made_here: list[Version] = []

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        fs, pattern = get_file_system(
            self._spark, f"{self._location}/*/{_SUCCESS_MARKER}"
        )
        markers = fs.globStatus(pattern)
        folders = [marker.getPath().getParent().toString() for marker in markers]
        committed_versions = [
            Version(self._spark, folder, int(match["number"]), match["kind"])
            for folder in folders
            if (match := _VERSION_FOLDER_PATTERN.search(folder))
        ]
        return sorted(committed_versions, key=lambda version: version.number)

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(reversed(self.versions()), None)

    def next_number(self) -> int:
        """Return the next version number, starting at 1."""
        latest = self.latest()
        return latest.number + 1 if latest else 1

    @contextmanager
    def new_version(self, kind: str = FULL) -> Iterator[Version]:
        """Yield a new version to write to, and commit it only if the block exits without error."""
        number = self.next_number()
        folder = f"{self._location}/{number:06d}-{kind}-{uuid.uuid4().hex[:8]}"
        version = Version(self._spark, folder, number, kind)
        yield version
        fs, marker_path = get_file_system(self._spark, version.path(_SUCCESS_MARKER))
        fs.create(marker_path, False).close()
        self._made_here.append(version)
        log.info("Published %s", folder)

    def retire(self, keep: Container[int]) -> None:
        """Delete the versions written by this instance, except those whose numbers are in ``keep``.

        This limits storage growth in long-running streams. Other runs' versions are never deleted.
        """
        for version in [
            created for created in self._made_here if created.number not in keep
        ]:
            fs, path = get_file_system(self._spark, version.location)
            fs.delete(path, True)
            self._made_here.remove(version)


def publish(
    spark: SparkSession, output: str | None, purpose: str
) -> AbstractContextManager[Version]:
    """Open a new version at ``output``, defaulting to a new folder on shared storage."""
    return VersionedFolder(
        spark, output or new_output_folder(spark, purpose)
    ).new_version()


def get_published_version(spark: SparkSession, output: str) -> Version:
    """Return the latest committed version at ``output``, or raise ``SourceError``."""
    version = VersionedFolder(spark, output).latest()
    if version is None:
        raise SourceError(f"No complete output was found at {output}.")
    return version

"""A merge-on-read table with upsert support, backed by plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardcast.errors import SourceError
from wardcast.operators.dedup import get_first_per_key
from wardcast.operators.joins import null_safe_join
from wardcast.sources.versions import FULL, Version, VersionedFolder

# Delta version kinds: a single upsert, or all changes since the last full snapshot compacted.
_CHANGES = "changes"
_COMPACTED = "combined"

_ROWS = "rows"

# Compaction rewrites the full table only when deltas reach this fraction of the snapshot size.
_REWRITE_THRESHOLD = 0.25


class KeyedTable:
    """A table with one row per key, using null-safe key comparison.

    An upsert writes only the changed rows as a new delta version, so its cost scales with the
    change rather than the table, and an interrupted upsert leaves the table unchanged. Reads merge
    the deltas into the latest full snapshot. To keep reads fast, deltas are compacted once
    ``compact_after`` of them have accumulated.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        self._location = location
        self._folder = VersionedFolder(spark, location)
        self._keys = list(keys)
        self._compact_after = compact_after

    def revision(self) -> int:
        """Return the revision number, which starts at 0 and increases with every write."""
        return self._folder.next_number() - 1

    def read(self) -> DataFrame:
        """Return the current rows by merging any deltas into the latest full snapshot."""
        live_versions = self._live_versions()
        if not live_versions:
            raise SourceError(f"No table has been stored at {self._location}.")
        base_df = live_versions[0].read(_ROWS)
        if len(live_versions) == 1:
            return base_df
        delta_df = self._newest_rows(live_versions[1:], base_df.schema)
        unchanged_df = null_safe_join(
            base_df, delta_df.select(self._keys), self._keys, "left_anti"
        )
        return unchanged_df.unionByName(delta_df)

    def superseded(self) -> list[Version]:
        """Return versions no longer needed to read the table, whichever run wrote them."""
        live_versions = self._live_versions()
        latest = live_versions[-1].number if live_versions else 0
        return [
            v
            for v in self._folder.versions()
            if v.number < latest and v not in live_versions
        ]

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        self._write(FULL, df)

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows by key from ``df``, which must have unique keys."""
        live_versions = self._live_versions()
        self._write(_CHANGES if live_versions else FULL, df)
        if len(live_versions) >= self._compact_after:
            self._compact()

    def _write(self, kind: str, df: DataFrame) -> None:
        with self._folder.new_version(kind) as version:
            version.write(_ROWS, df)

    def _compact(self) -> None:
        base, *deltas = live_versions = self._live_versions()
        # Superseded versions are deleted one compaction later, as readers may still be using them.
        self._folder.retire(keep={version.number for version in live_versions})
        if sum(version.size() for version in deltas) < _REWRITE_THRESHOLD * base.size():
            self._write(_COMPACTED, self._newest_rows(deltas, base.read(_ROWS).schema))
        else:
            self._write(FULL, self.read())

    def _live_versions(self) -> list[Version]:
        """Return the latest full snapshot followed by the deltas to apply to it."""
        live_versions = []
        for version in self._folder.versions():
            retained = {
                FULL: [],
                _COMPACTED: live_versions[:1],
                _CHANGES: live_versions,
            }[version.kind]
            live_versions = [*retained, version]
        return live_versions

    def _newest_rows(self, deltas: Sequence[Version], schema: StructType) -> DataFrame:
        if len(deltas) == 1:
            return deltas[0].read(_ROWS, schema)
        versioned_dfs = [
            version.read(_ROWS, schema).withColumn("_version", F.lit(version.number))
            for version in deltas
        ]
        union_df = reduce(DataFrame.unionByName, versioned_dfs)
        return get_first_per_key(union_df, self._keys, [F.desc("_version")]).drop(
            "_version"
        )

"""Removes boilerplate: lines that appear on many different sites. DataFrame functions only.

A line's spread is sketched with HyperLogLog. Sketches merge before the shuffle, so a line that is
on every page costs one small sketch per task. Only lines whose estimate is too close to call have
their sites counted exactly, and those have few sites by definition.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.llm.documents import select_texts
from wardcast.operators.joins import broadcast_if_small
from wardcast.scratch import materialize, scratch_scope

# Estimates within this many standard errors of the threshold are not trusted.
_STANDARD_ERRORS = 8


@dataclass(frozen=True)
class BoilerplateRemover:
    """Treats a line as boilerplate if at least ``min_sites`` values of the ``site`` column have it.

    Lines end at line feeds and are compared without their outer ASCII white space. Blank lines
    always stay. A null site adds to no line's spread, but its documents are cleaned like others.
    Sketches have ``2 ** precision`` registers.
    """

    min_sites: int = 10
    site: str = "source"
    precision: int = 12

    def clean(self, docs: DataFrame) -> DataFrame:
        """For every row: ``doc_id``, its ``text`` without boilerplate, ``n_lines``, ``n_removed``.

        The lines that stay are unchanged and in order. A null text is one blank line, a text of
        nothing but boilerplate becomes empty, and repeated rows stay repeated.
        """
        with scratch_scope(docs.sparkSession) as scope:
            occurrences = materialize(self._occurrences(docs))
            boilerplate = broadcast_if_small(
                materialize(self._boilerplate(occurrences))
            )
            removals = occurrences.join(boilerplate, "line_hash", "left_semi").groupBy(
                "doc_id"
            )
            removals = scope.keep(
                removals.agg(F.collect_set("position").alias("removed"))
            )
        marked = select_texts(docs).join(broadcast_if_small(removals), "doc_id", "left")
        split = marked.select(
            "doc_id",
            F.split("text", "\n").alias("lines"),
            F.coalesce("removed", F.array()).alias("removed"),
        )
        kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
        return split.select(
            "doc_id",
            F.array_join(F.transform(kept, lambda at: F.col("lines")[at]), "\n").alias(
                "text"
            ),
            F.size("lines").cast("long").alias("n_lines"),
            F.size("removed").cast("long").alias("n_removed"),
        )

    def _occurrences(self, docs: DataFrame) -> DataFrame:
        rows = select_texts(docs, F.col(self.site).cast("string").alias("site"))
        lines = F.posexplode(F.split("text", "\n")).alias("position", "line")
        content = F.btrim("line", F.lit(string.whitespace))
        return (
            rows.select("doc_id", "site", lines)
            .filter(F.col("line").rlike(r"\S"))
            .select(
                "doc_id", "site", "position", F.unhex(F.md5(content)).alias("line_hash")
            )
        )

    def _boilerplate(self, occurrences: DataFrame) -> DataFrame:
        sited = occurrences.filter(F.col("site").isNotNull())
        # Sites are hashed first because a sketch ignores the empty string.
        sketch = F.hll_sketch_agg(F.xxhash64("site"), self.precision)
        spread = sited.groupBy("line_hash").agg(
            F.hll_sketch_estimate(sketch).alias("estimate")
        )
        margin = 1 + self.min_sites * _STANDARD_ERRORS * 1.04 / 2 ** (
            self.precision / 2
        )
        wide = materialize(spread.filter(F.col("estimate") >= self.min_sites - margin))
        is_certain = F.col("estimate") > self.min_sites + margin
        doubtful = broadcast_if_small(wide.filter(~is_certain).select("line_hash"))
        # Stored, because a frequent line's join is split only if nothing reuses its partitioning.
        seen = materialize(
            sited.select("line_hash", "site").join(doubtful, "line_hash", "semi")
        )
        recounted = seen.groupBy("line_hash").agg(
            F.count_distinct("site").alias("n_sites")
        )
        confirmed = recounted.filter(F.col("n_sites") >= self.min_sites).select(
            "line_hash"
        )
        return wide.filter(is_certain).select("line_hash").union(confirmed)

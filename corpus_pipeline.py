"""Five-stage pipeline that builds a training mix from the ``documents`` table.

Each stage consumes the full output of the previous stage. All stages except the last are filters:
they return a subset of their input rows with values and columns unchanged. Every stage drops rows
with a null ``doc_id`` and accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardcast.llm.decontamination import Decontaminator
from wardcast.llm.exact_dedup import drop_exact_duplicates
from wardcast.llm.jaccard_join import JaccardJoin
from wardcast.llm.language import LanguageIdentifier
from wardcast.llm.mixing import Mixer, assign_cyclic_weights
from wardcast.scratch import scratch_scope
from wardcast.sources.tables import read_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on ``lang``; drop rows with null text or an unidentified language."""
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest ``doc_id``. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return JaccardJoin(width=5, threshold=0.8).drop_near_copies(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the ``benchmark`` table."""
    return Decontaminator().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources with cyclic weights 1, 2 and 3; return one row per draw in training order."""
    return Mixer().plan(docs, assign_cyclic_weights(docs, (1, 2, 3))).apply(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each output as Parquet for the next stage."""
    return _run_stages(STAGES, spark, sf_dir)


def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run and materialize the stages, releasing each stage's input once its output is written."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = stages
    with scratch_scope(spark) as scope:
        return scope.keep(
            last_stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir)
        )

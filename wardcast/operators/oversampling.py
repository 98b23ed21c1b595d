"""Synthetic minority oversampling (SMOTE; Chawla et al., JAIR 2002)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.operators.balance import ClassCounts, filter_by_class
from wardcast.operators.neighbours import NeighbourSearch
from wardcast.operators.ordering import sort_by
from wardcast.operators.sampling import SEED

# If a base row generates more synthetic samples than this, they are split across tasks.
_SAMPLES_PER_RUN = 10_000


def smote(
    df: DataFrame,
    key: str,
    search: NeighbourSearch = NeighbourSearch(),
    seed: int = SEED,
) -> DataFrame:
    """Balance a DataFrame of ``key``, ``label`` and ``features`` by adding synthetic rows.

    Each synthetic row interpolates by a random fraction ``gap`` from a random minority row, whose
    key it inherits, to one of its nearest neighbours chosen at random, ``neighbour_id``.
    ``sample_no`` numbers each key's synthetic rows from 1 and is 0 for original rows. A class with
    fewer than two rows is not oversampled. Random values are derived from hashes, so they do not
    depend on row order or partitioning.
    """
    original_df = df.select(
        key,
        F.lit(0).cast("long").alias("sample_no"),
        "label",
        F.lit(None).cast("long").alias("neighbour_id"),
        F.lit(None).cast("double").alias("gap"),
        "features",
    )
    counts = ClassCounts.of(df)
    n_minority, minority_label = min((counts.negative, 0), (counts.positive, 1))
    if n_minority < 2 or 2 * n_minority == counts.total:
        return original_df

    def hash_with_seed(namespace: str, *id_cols: str) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(namespace), *id_cols)

    minority_df = sort_by(
        filter_by_class(df, minority_label).select(key, "label", "features"),
        [key],
        "_at",
    )
    sample_ids_df = df.sparkSession.range(counts.total - 2 * n_minority)
    sample_counts_df = sample_ids_df.groupBy(
        (F.pmod(hash_with_seed("start", "id"), F.lit(n_minority)) + 1).alias("_at")
    ).count()
    chunk_starts = F.sequence(F.lit(1), "count", F.lit(_SAMPLES_PER_RUN))
    chunks_df = sample_counts_df.withColumn("_from", F.explode(chunk_starts))
    sample_numbers = F.sequence(
        "_from", F.least("count", F.col("_from") + _SAMPLES_PER_RUN - 1)
    )
    samples_df = chunks_df.repartition("_at", "_from").select(
        "_at", F.explode(sample_numbers).alias("sample_no")
    )

    neighbour_index = F.pmod(
        hash_with_seed("neighbour", key, "sample_no"), F.size("neighbours")
    ).cast("int")
    pairs_df = (
        samples_df.join(
            minority_df.join(search.neighbours(minority_df, key, "features"), key),
            "_at",
        )
        .withColumn("neighbour_id", F.col("neighbours")[neighbour_index])
        .withColumn(
            "gap",
            F.shiftrightunsigned(hash_with_seed("gap", key, "sample_no"), 11) / 2**53,
        )
        .join(
            minority_df.select(key, "features").toDF("neighbour_id", "towards"),
            "neighbour_id",
        )
    )
    interpolated = F.zip_with(
        "features",
        "towards",
        lambda base, neighbour: base + F.col("gap") * (neighbour - base),
    )
    return original_df.union(
        pairs_df.withColumn("features", interpolated).select(original_df.columns)
    )

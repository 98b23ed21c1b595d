"""Join helpers, including null-safe, broadcast and salted joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.session import get_parallelism

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
_NUM_SALT_BUCKETS = 64


def attach_targets(
    features_df: DataFrame, targets_df: DataFrame, key: str
) -> DataFrame:
    """Full outer join features and targets on a unique key.

    ``found_in`` records each row's source: 'both', 'features' or 'targets'.
    """
    left_df = features_df.withColumn("_in_features", F.lit(True))
    right_df = targets_df.withColumn("_in_targets", F.lit(True))
    found_in = (
        F.when(F.col("_in_targets").isNull(), "features")
        .when(F.col("_in_features").isNull(), "targets")
        .otherwise("both")
    )
    joined_df = left_df.join(right_df, key, "full_outer")
    return joined_df.withColumn("found_in", found_in).drop(
        "_in_features", "_in_targets"
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Inner or left join using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Left join a possibly skewed batch or streaming DataFrame to a lookup table with unique keys.

    The lookup table is measured and broadcast if it is small. Otherwise the join is salted using
    the evenly distributed column ``spread_by``, and the lookup is replicated for every salt.
    """
    if _measured_bytes(lookup_df) <= broadcast_bytes:
        return df.join(F.broadcast(lookup_df), key, "left")
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(spread_by), F.lit(_NUM_SALT_BUCKETS))
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(
        replicated_df.hint("shuffle_hash"), [key, "_salt"], "left"
    ).drop("_salt")


def broadcast_if_small(
    table: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Measure a materialized table and add a broadcast hint if it fits; larger ones are shuffled."""
    return F.broadcast(table) if _measured_bytes(table) <= broadcast_bytes else table


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without shuffling a group to one task.

    Groups are partially aggregated before the shuffle. The results are joined back with a salt
    from the evenly distributed column ``spread_by``, replicated only for the salts a group uses.
    ``df`` is scanned twice, and rows with a null key are dropped.
    """
    n_salts = F.lit(get_parallelism(df.sparkSession))
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), n_salts).cast("int")
    )
    aggregated_df = salted_df.groupBy(*keys).agg(
        F.collect_set("_salt").alias("_salt"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    replicated_df = aggregated_df.withColumn("_salt", F.explode("_salt"))
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def _measured_bytes(table: DataFrame) -> int:
    return table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0

"""Standardisation of numeric features.

MLlib's ``StandardScaler`` divides by the sample standard deviation and always outputs zero for a
feature that was constant during fitting. This scaler divides by the population standard deviation,
or by 1 for a constant feature.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardcast.operators.columns import by_name
from wardcast.operators.missing import append_null_row
from wardcast.session import create_small_df

_STATISTICS_SCHEMA = (
    "feature string, feature_no int, n bigint, mean double, scale double"
)


def scaled_names(features: Sequence[str]) -> list[str]:
    """Return the standardised column name for each feature."""
    return [f"z_{name}" for name in features]


def assemble_features(features: Sequence[str]) -> Column:
    """Assemble the features into an array of doubles, in the given order."""
    return F.array(*(by_name(name).cast("double") for name in features))


def scaler_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one (feature, feature_no, n, mean, scale) row per feature.

    ``mean`` and ``scale`` are null for a feature with no values.
    """
    exploded_df = append_null_row(df.select(*map(by_name, features))).select(
        F.posexplode(assemble_features(features)).alias("index", "value")
    )
    # Detect constant features with min == max, since rounding can give them a nonzero stddev.
    scale = F.when(F.min("value") == F.max("value"), 1.0).otherwise(
        F.stddev_pop("value")
    )
    stats = exploded_df.groupBy("index").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), scale.alias("scale")
    )
    return stats.select(
        F.get(F.lit(list(features)), "index").alias("feature"),
        (F.col("index") + 1).alias("feature_no"),
        "n",
        "mean",
        "scale",
    )


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding the fitted mean and scale of each feature, in feature order."""

    learned: Mapping[str, Row]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Compute the feature statistics in one pass."""
        return cls.from_statistics(scaler_statistics(df, features).collect())

    @classmethod
    def from_statistics(cls, rows: Iterable[Row]) -> Scaler:
        """Build a scaler from the rows of a ``statistics`` table."""
        return cls(
            {row.feature: row for row in sorted(rows, key=lambda row: row.feature_no)}
        )

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics with the same schema as ``scaler_statistics``."""
        rows = [
            (name, row.feature_no, row.n, row.mean, row.scale)
            for name, row in self.learned.items()
        ]
        return create_small_df(spark, rows, _STATISTICS_SCHEMA)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each feature's z-score as a ``z_`` column, preserving nulls."""
        z_scores = [
            (by_name(name).cast("double") - row.mean) / row.scale
            for name, row in self.learned.items()
        ]
        return df.withColumns(dict(zip(scaled_names(list(self.learned)), z_scores)))

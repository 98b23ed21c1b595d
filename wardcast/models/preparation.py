"""Reusable feature preprocessing: categorical encoding followed by scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.operators.encoding import CategoryEncoder
from wardcast.operators.scaling import Scaler
from wardcast.sources.versions import Version


@dataclass(frozen=True)
class Preprocessor:
    """A fitted encoder and scaler that transform batch or streaming data without refitting."""

    encoder: CategoryEncoder
    scaler: Scaler

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        categorical: Sequence[str],
        vocabulary_df: DataFrame | None = None,
    ) -> Preprocessor:
        """Fit on ``df``, taking modes and category codes from ``vocabulary_df`` if provided."""
        encoder_df = df if vocabulary_df is None else vocabulary_df
        encoder = CategoryEncoder.fit(encoder_df, categorical)
        return cls(encoder, Scaler.fit(encoder.transform(df), features))

    @classmethod
    def load(cls, version: Version) -> Preprocessor:
        """Load a preprocessor from the ``tables`` saved in an output version."""
        scaling_stats = version.read("scaling").collect()
        categorical = [row.feature for row in scaling_stats if row.is_categorical]
        encoder = CategoryEncoder.from_vocabulary(
            version.read("vocabulary"), categorical
        )
        return cls(encoder, Scaler.from_statistics(scaling_stats))

    @property
    def features(self) -> list[str]:
        """The feature names, in order."""
        return list(self.scaler.learned)

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Export the fitted state as tables that ``load`` can read back."""
        is_categorical = F.col("feature").isin(*self.encoder.sizes)
        return {
            "vocabulary": self.encoder.vocabulary(spark),
            "scaling": self.scaler.statistics(spark).withColumn(
                "is_categorical", is_categorical
            ),
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Encode categorical features, and add ``n_unseen`` and a ``z_`` column per feature."""
        return self.scaler.transform(self.encoder.transform(df))

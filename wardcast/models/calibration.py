"""Probability calibration of model scores using isotonic regression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast.scratch import materialize, scratch_scope
from wardcast.session import run_concurrently


@dataclass(frozen=True)
class Calibration:
    """Per-model calibration curves: non-decreasing least-squares fits from score to probability."""

    curves: Mapping[str, IsotonicRegressionModel]

    @classmethod
    def fit(cls, scored: DataFrame) -> Calibration:
        """Fit one curve per model from rows of ``model``, ``label`` and ``score``.

        Equal scores are aggregated into one weighted point before the shuffle. MLlib then pools
        adjacent violators in one task per score range, and merges only the pooled results.
        """
        regression = IsotonicRegression(
            featuresCol="score",
            labelCol="rate",
            weightCol="n",
            predictionCol="probability",
        )
        rates = scored.groupBy("model", "score").agg(
            F.avg("label").alias("rate"), F.count("*").alias("n")
        )
        with scratch_scope(scored.sparkSession):
            points = materialize(rates)
            jobs = {
                name: partial(
                    regression.copy().fit, points.filter(F.col("model") == name)
                )
                for (name,) in points.select("model").distinct().collect()
            }
            return cls(run_concurrently(scored.sparkSession, jobs))

    def transform(self, scored: DataFrame) -> DataFrame:
        """Add a calibrated ``probability`` column, which is null for models without a curve.

        Values are linearly interpolated between fitted scores and clamped outside their range.
        """
        model = F.col("model")
        parts = [
            curve.transform(scored.filter(model == k))
            for k, curve in self.curves.items()
        ]
        unmatched = scored.filter(~model.isin(*self.curves) | model.isNull())
        uncalibrated = unmatched.withColumn("probability", F.lit(None).cast("double"))
        return reduce(DataFrame.unionByName, parts, uncalibrated)

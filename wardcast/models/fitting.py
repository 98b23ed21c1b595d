"""Model training and scoring on preprocessed data."""

from __future__ import annotations

import logging
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    ProbabilisticClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.errors import TrainingDataError
from wardcast.functions.metrics import predict_class
from wardcast.models.learners import FEATURES_COL, Learner, Learners, TreeLearner
from wardcast.models.preparation import Preprocessor
from wardcast.models.trees.blocks import BinnedRows
from wardcast.models.trees.saved import extract_boosted_ensemble
from wardcast.models.trees.scoring import mean_probability
from wardcast.operators.balance import ClassCounts, class_sizes
from wardcast.operators.columns import by_name
from wardcast.operators.missing import is_complete
from wardcast.operators.scaling import assemble_features
from wardcast.session import get_fit_semaphore, run_concurrently
from wardcast.sources.versions import Version

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RiskModel:
    """An averaging ensemble of fitted MLlib classifiers, with its input column names."""

    members: Sequence[ProbabilisticClassificationModel]
    inputs: Sequence[str]

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the feature vector column, filling null inputs with 0."""
        return df.withColumn(FEATURES_COL, array_to_vector(self.values()))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``prediction`` (the more probable class).

        Both are null for rows with a missing input. Newly fitted tree models and reloaded boosted
        models have an ``ensemble`` attribute, which reproduces MLlib's probabilities in batches.
        """
        if all(hasattr(member, "ensemble") for member in self.members):
            output_cols = []
            mean = mean_probability(
                [member.ensemble for member in self.members], self.values()
            )
        else:
            output_cols = [member.getProbabilityCol() for member in self.members]
            mean = sum(vector_to_array(F.col(name))[1] for name in output_cols) / len(
                output_cols
            )
            df = PipelineModel(self.members).transform(self.with_vector(df))
        return (
            df.withColumn("score", F.when(is_complete(self.inputs), mean))
            .withColumn("prediction", predict_class(F.col("score")))
            .drop(FEATURES_COL, *output_cols)
        )

    def values(self) -> Column:
        """Return the inputs as an array column, filling nulls with 0."""
        filled = [
            F.coalesce(by_name(name).cast("double"), F.lit(0.0)) for name in self.inputs
        ]
        return F.array(*filled)


@dataclass(frozen=True)
class Scorer:
    """A model bundled with the preprocessor it was trained with, for scoring new data."""

    preparation: Preprocessor
    model: RiskModel

    @classmethod
    def fit(
        cls, learner: Learner, preprocessor: Preprocessor, df: DataFrame, key: str
    ) -> Scorer:
        """Fit a model to cleaned rows using an already fitted preprocessor."""
        model = fit(learner, preprocessor.transform(df), preprocessor.features, key)
        return cls(preprocessor, model)

    @classmethod
    def load(cls, version: Version, learners: Sequence[Learner] = Learners()) -> Scorer:
        """Load a scorer from an output version. Its model type must match one of ``learners``."""
        preprocessor = Preprocessor.load(version)
        members = PipelineModel.load(version.path("model")).stages
        learner = next(x for x in learners if isinstance(members[0], x.model_type))
        for member in members:
            if isinstance(member, GBTClassificationModel):
                member.ensemble = extract_boosted_ensemble(version.spark, member)
        return cls(
            preprocessor, RiskModel(members, learner.inputs(preprocessor.features))
        )

    def save(self, version: Version) -> None:
        """Save the model in MLlib format, with its imputation, encoding and scaling tables."""
        version.write_all(self.preparation.tables(version.spark))
        PipelineModel(self.model.members).save(version.path("model"))

    def score(self, df: DataFrame) -> DataFrame:
        """Preprocess and score cleaned batch or streaming rows. Rows are scored independently."""
        return self.model.score(self.preparation.transform(df))


class TrainingRows:
    """Preprocessed, labelled rows with a unique ``key``, reusable across model fits.

    The rows are validated, weighted and laid out once per learner type, regardless of
    hyperparameters, and binned once for all tree learners. If ``df`` is a subset of the training
    set, ``training_set`` holds the class counts of the full set.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        key: str,
        training_set: ClassCounts | None = None,
    ):
        self._rows = df
        self._features = features
        self._key = key
        self._training_set = training_set
        self._arranged: dict[type, tuple[DataFrame | BinnedRows, ClassCounts]] = {}
        self._binned: dict[tuple[str, ...], tuple[BinnedRows, ClassCounts]] = {}
        self._lock = threading.Lock()

    def fit(self, learner: Learner) -> RiskModel:
        """Fit one model. This method is thread-safe."""
        spark = self._rows.sparkSession
        inputs = learner.inputs(self._features)
        with self._lock:
            if type(learner) not in self._arranged:
                self._arranged[type(learner)] = self._arrange(learner, inputs)
        examples, counts = self._arranged[type(learner)]
        log.info("Fitting %s to %s", learner, counts)

        def fit_member(index: int, member: Learner) -> ProbabilisticClassificationModel:
            estimator = member.estimator(counts, len(inputs))
            with get_fit_semaphore(spark):
                model = estimator.setParams(
                    featuresCol=FEATURES_COL, weightCol="weight"
                ).fit(examples)
            model.setRawPredictionCol("").setPredictionCol("")
            return model.setProbabilityCol(f"_probabilities_{index}")

        jobs = {
            i: partial(fit_member, i, member)
            for i, member in enumerate(learner.members())
        }
        return RiskModel(list(run_concurrently(spark, jobs).values()), inputs)

    def _arrange(
        self, learner: Learner, inputs: Sequence[str]
    ) -> tuple[DataFrame | BinnedRows, ClassCounts]:
        cache = self._binned if isinstance(learner, TreeLearner) else {}
        binned, counts = cache.get(tuple(inputs)) or (
            None,
            _validate_and_count_classes(self._rows, inputs),
        )
        examples = self._rows.select(
            self._key,
            "label",
            learner.weights(counts, self._training_set or counts).alias("weight"),
            learner.vector(assemble_features(inputs)).alias(FEATURES_COL),
        )
        if binned:
            return learner.rearrange(binned, examples, counts.total), counts
        cache[tuple(inputs)] = (
            learner.arrange(examples, self._key, counts.total),
            counts,
        )
        return cache[tuple(inputs)]


def fit(
    learner: Learner, df: DataFrame, features: Sequence[str], key: str
) -> RiskModel:
    """Fit a model to preprocessed, labelled rows with a unique ``key``."""
    return TrainingRows(df, features, key).fit(learner)


def score_with_models(
    models: Mapping[str, RiskModel], df: DataFrame, key: str
) -> DataFrame:
    """Score rows with several models in one pass, as (key, label, model, score, prediction)."""
    for name, model in models.items():
        df = model.score(df).withColumnRenamed("score", name)
    scores = df.unpivot([key, "label"], list(models), "model", "score")
    return scores.withColumn("prediction", predict_class(F.col("score")))


def _validate_and_count_classes(df: DataFrame, inputs: Sequence[str]) -> ClassCounts:
    """Return the class counts, raising ``TrainingDataError`` on an empty class or null inputs."""
    n_rows, n_negative, n_positive, *non_null_counts = df.agg(
        F.count("*"), *class_sizes(), *(F.count(by_name(name)) for name in inputs)
    ).first()
    if not (n_negative and n_positive):
        raise TrainingDataError(
            "Both classes need training rows, but there are "
            f"{n_negative} with label 0 and {n_positive} with label 1."
        )
    cols_with_nulls = [
        name for name, count in zip(inputs, non_null_counts) if count < n_rows
    ]
    if cols_with_nulls:
        raise TrainingDataError(
            f"Training rows have missing values in {cols_with_nulls}."
        )
    return ClassCounts(n_negative, n_positive)

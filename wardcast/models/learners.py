"""Logistic regression, random forest and GBT learners, defaulting to the study's settings."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    ProbabilisticClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame

from wardcast.models.trees.blocks import MAX_BINS, BinnedRows
from wardcast.models.trees.boosting import BinnedGBTClassifier
from wardcast.models.trees.forest import BinnedForestClassifier
from wardcast.operators.balance import (
    ClassCounts,
    balanced_class_weights,
    positive_class_weights,
)
from wardcast.operators.sampling import SEED
from wardcast.operators.scaling import scaled_names
from wardcast.scratch import checkpoint
from wardcast.session import get_parallelism

# Column containing each row's assembled features.
FEATURES_COL = "_features"

# Number of subforests to split a forest into, if its trees divide evenly.
_NUM_SUBFORESTS = 4

# MLlib adds the partition index to the seed, so subforest seeds must be spaced far apart.
_SEED_STRIDE = 2**32

# Every boosting task ships all trees since the last checkpoint, so keep the interval short.
_TREES_PER_CHECKPOINT = 15

# Minimum rows per task for a linear fit to benefit from more parallelism.
_MIN_LINEAR_ROWS = 25_000


class Learner(ABC):
    """Base class for training one model type. Subclass it to use any other MLlib classifier."""

    name: ClassVar[str]
    model_type: ClassVar[type]

    # Launching a task and merging its result costs about as much as training on this many rows.
    task_cost_in_rows: ClassVar[int] = 6_000

    # MLlib caches about 500 MB for this many rows.
    max_rows_per_task: ClassVar[int] = 2_000_000

    @abstractmethod
    def estimator(
        self, counts: ClassCounts, n_features: int
    ) -> ProbabilisticClassifier:
        """Build the MLlib estimator for training data with the given class counts."""

    def members(self) -> list[Learner]:
        """Return the independent ensemble members, which are fitted in parallel and averaged."""
        return [self]

    def inputs(self, features: Sequence[str]) -> list[str]:
        """Return the model's input column names for the given features."""
        return list(features)

    def weights(self, counts: ClassCounts, training_set: ClassCounts) -> Column:
        """Return the sample weight column. Validation fits use only part of the training set."""
        return balanced_class_weights(counts)

    def vector(self, feature_array: Column) -> Column:
        """Convert a feature array column to the format that ``arrange`` expects."""
        return array_to_vector(feature_array)

    def arrange(self, df: DataFrame, key: str, n_rows: int) -> DataFrame | BinnedRows:
        """Repartition, sort and checkpoint the training data.

        MLlib samples rows, and pairs them with their running predictions, by their position in a
        partition. Sorting makes fits reproducible. Checkpointing preserves that order when a lost
        partition is recovered, and keeps the query plan out of the fit's thousands of tasks.
        """
        return checkpoint(
            df.repartition(self.partitions(n_rows), key).sortWithinPartitions(key)
        )

    def partitions(self, n_rows: int) -> int:
        """Return the number of partitions to train on.

        A fit can run thousands of short jobs, so this balances task overhead against work per
        task. The result depends only on the row count, so sampling is identical on any cluster.
        """
        ideal_partitions = math.sqrt(max(n_rows / self.task_cost_in_rows, 1))
        return max(
            2 ** round(math.log2(ideal_partitions)),
            math.ceil(n_rows / self.max_rows_per_task),
        )


@dataclass(frozen=True)
class Logistic(Learner):
    """Logistic regression on standardised features, with balanced class weights.

    Minimises the weighted sum of log losses plus an L2 term: ``penalty`` times half the sum of
    squared coefficients, excluding the intercept.
    """

    name = "logistic"
    model_type = LogisticRegressionModel

    max_iterations: int = 1000
    penalty: float = 1.0

    def estimator(self, counts: ClassCounts, n_features: int) -> LogisticRegression:
        # MLlib divides the loss by the total weight, and balanced weights sum to the row count.
        return LogisticRegression(
            family="binomial",
            maxIter=self.max_iterations,
            regParam=self.penalty / counts.total,
            standardization=False,
            tol=1e-8,
        )

    def inputs(self, features: Sequence[str]) -> list[str]:
        return scaled_names(features)

    def arrange(self, df: DataFrame, key: str, n_rows: int) -> DataFrame:
        """Coalesce the data. With no sampling, it needs no sort and can use the whole cluster."""
        parallelism = min(get_parallelism(df.sparkSession), n_rows // _MIN_LINEAR_ROWS)
        return df.coalesce(max(parallelism, self.partitions(n_rows)))


class TreeLearner(Learner):
    """Base class for tree learners on binned rows. Sampling is by key, not partition position."""

    # Adding a task is worthwhile once the existing tasks have this many rows each.
    rows_per_task: ClassVar[int]

    def vector(self, feature_array: Column) -> Column:
        return feature_array

    def arrange(self, df: DataFrame, key: str, n_rows: int) -> BinnedRows:
        return BinnedRows.of(df, key, FEATURES_COL, n_rows, self._tasks(df, n_rows))

    def rearrange(
        self, binned_rows: BinnedRows, df: DataFrame, n_rows: int
    ) -> BinnedRows:
        """Prepare training data like ``arrange``, reusing another tree learner's binned rows."""
        return binned_rows.weighted_as(df, self._tasks(df, n_rows))

    def _tasks(self, df: DataFrame, n_rows: int) -> int:
        """Return the task count: one per core, adjusted for small or very large datasets."""
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        n_waves = math.ceil(n_rows / (n_cores * self.max_rows_per_task))
        return min(n_cores * n_waves, math.ceil(n_rows / self.rows_per_task))


@dataclass(frozen=True)
class Forest(TreeLearner):
    """Random forest with Gini impurity, bootstrap sampling and balanced class weights."""

    name = "forest"
    model_type = RandomForestClassificationModel
    rows_per_task = 250_000

    trees: int = 200
    max_depth: int = 10
    min_rows_per_leaf: int = 10
    seed: int = SEED

    def estimator(self, counts: ClassCounts, n_features: int) -> RandomForestClassifier:
        # The square root of the feature count is rounded down, unlike with MLlib's 'sqrt'.
        return BinnedForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_rows_per_leaf,
            featureSubsetStrategy=str(math.isqrt(n_features)),
            maxBins=MAX_BINS,
            seed=self.seed,
        )

    def members(self) -> list[Forest]:
        """Split the forest into equal-sized, separately seeded subforests to be averaged.

        Subforests train in parallel, so cores stay busy while one waits for a level's last task.
        """
        n_subforests = math.gcd(self.trees, _NUM_SUBFORESTS)
        seeds = [self.seed + index * _SEED_STRIDE for index in range(n_subforests)]
        return [
            replace(self, trees=self.trees // n_subforests, seed=seed) for seed in seeds
        ]


@dataclass(frozen=True)
class Boosted(TreeLearner):
    """Log-loss gradient-boosted trees, weighting positives by the training set's class ratio."""

    name = "boosted"
    model_type = GBTClassificationModel
    rows_per_task = 250_000

    trees: int = 300
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = SEED

    def estimator(self, counts: ClassCounts, n_features: int) -> GBTClassifier:
        return BinnedGBTClassifier(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            maxBins=MAX_BINS,
            checkpointInterval=_TREES_PER_CHECKPOINT,
            seed=self.seed,
        )

    def weights(self, counts: ClassCounts, training_set: ClassCounts) -> Column:
        return positive_class_weights(training_set)


class Learners(NamedTuple):
    """The learners compared in the study, in reporting order."""

    logistic: Logistic = Logistic()
    forest: Forest = Forest()
    boosted: Boosted = Boosted()

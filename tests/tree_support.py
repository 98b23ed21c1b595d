"""Synthetic data and helpers for the tree model tests."""

import uuid

import numpy as np

from tests.support import sigmoid
from wardcast.models.fitting import RiskModel
from wardcast.models.learners import FEATURES_COL
from wardcast.operators.balance import ClassCounts
from wardcast.scratch import materialize
from wardcast.session import create_small_df

INPUT_COLUMNS = ["x", "y", "z"]


def make_synthetic_rows(spark, n_rows=4000):
    """Create a DataFrame whose label depends on all of ``INPUT_COLUMNS``."""
    rng = np.random.default_rng(7)
    x, y, z = rng.integers(0, (40, 9, 3), (n_rows, 3)).T
    labels = rng.random(n_rows) < sigmoid(np.sin(x / 3) + y * z / 8 - 1.5)
    data = np.column_stack([np.arange(n_rows), labels, x, y, z]).tolist()
    return materialize(
        create_small_df(spark, data, "id bigint, label int, x int, y int, z int")
    )


def collect_scores(model, df):
    """Return the model's scores as a NumPy array, ordered by id."""
    return model.score(df).toPandas().sort_values("id").score.to_numpy()


def fit_mllib_reference(estimator_cls, learner, df):
    """Fit a reference MLlib model with the learner's hyperparameters and class weights."""
    counts = ClassCounts.of(df)
    param_map = learner.estimator(counts, len(INPUT_COLUMNS)).extractParamMap()
    estimator = estimator_cls()
    for param, value in param_map.items():
        estimator.set(estimator.getParam(param.name), value)
    train_df = RiskModel([], INPUT_COLUMNS).with_vector(df)
    train_df = train_df.withColumn("weight", learner.weights(counts, counts))
    model = estimator.setParams(featuresCol=FEATURES_COL, weightCol="weight").fit(
        train_df
    )
    return RiskModel(
        [model.setRawPredictionCol("").setPredictionCol("")], INPUT_COLUMNS
    )


def count_spark_jobs(spark, action):
    """Run ``action`` and return the number of Spark jobs it triggers."""
    context = spark.sparkContext
    group_id = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    job_ids = context.statusTracker().getJobIdsForGroup(group_id)
    assert job_ids
    return len(job_ids)

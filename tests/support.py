"""Assertion helpers and brute-force reference implementations for the tests."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np

from wardcast.hospital import CATEGORICAL_FEATURES, FEATURES
from wardcast.models.learners import Boosted, Forest, Learners
from wardcast.scratch import get_checkpoint_folder

# Small ensembles exercise the same code paths as the full-size ones in a fraction of the time.
FAST_LEARNERS = Learners(
    forest=Forest(trees=16, max_depth=4), boosted=Boosted(trees=4, max_depth=3)
)


def rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, optionally selecting only ``columns``."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(records):
    def sort_key(cell):
        return (cell is None, round(cell, 7) if isinstance(cell, float) else cell)

    return sorted(records, key=lambda row: [sort_key(cell) for cell in row])


def assert_rows_equal(df, expected):
    """Assert that ``df`` has exactly the expected rows, ignoring order and float rounding error."""
    actual = rows(df)
    expected = sort_rows(map(tuple, expected))
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(map(_cells_equal, got, wanted)), (
            got,
            wanted,
        )


def assert_matches_sql(df, query, data_dir):
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = conn.sql(query)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def list_scratch_dirs(spark):
    return set(
        Path(get_checkpoint_folder(spark).removeprefix("file:")).glob("scratch-*")
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metrics(df, operator, metric):
    """Execute ``df`` and return ``metric`` for each ``operator`` node in the executed plan."""

    def flatten_plan(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return flatten_plan(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return flatten_plan(node.plan())
        children = map(node.children().apply, range(node.children().size()))
        return [
            node,
            *(descendant for child in children for descendant in flatten_plan(child)),
        ]

    df.collect()
    nodes = flatten_plan(df._jdf.queryExecution().executedPlan())
    return [
        n.metrics().apply(metric).value()
        for n in nodes
        if n.nodeName().strip() == operator
    ]


def pairwise_auc(labels, scores):
    """Compute the AUC over all positive-negative pairs, or return None if there are no pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    margins = scores[labels == 1, None] - scores[None, labels == 0]
    return float(np.mean(np.sign(margins)) / 2 + 0.5) if margins.size else None


def fit_reference_logistic(features, labels):
    """Return the intercept and coefficients that minimise L2-regularised, class-balanced log loss."""
    labels = np.asarray(labels)
    design = np.column_stack([np.ones(len(labels)), features])
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    beta = np.zeros(design.shape[1])
    for _ in range(30):
        p = sigmoid(design @ beta)
        gradient = design.T @ (weights * (p - labels)) + penalty @ beta
        hessian = design.T @ (design * (weights * p * (1 - p))[:, None]) + penalty
        beta -= np.linalg.solve(hessian, gradient)
    return beta[0], beta[1:]


def impute_and_encode(train_pdf, stays_pdf):
    """Return float features, mode-imputing and ordinal-encoding categoricals from ``train_pdf``."""
    encoded_pdf = stays_pdf[list(FEATURES)].copy()
    for name in CATEGORICAL_FEATURES:
        train_values = train_pdf[name].dropna().tolist()
        codes = {
            category: code for code, category in enumerate(sorted(set(train_values)))
        }
        mode_code = codes[max(codes, key=train_values.count)] if codes else 0
        encoded_pdf[name] = [
            mode_code if x is None else codes.get(x, len(codes))
            for x in stays_pdf[name]
        ]
    return encoded_pdf.astype(float)


def standardise_features(train_pdf, encoded_pdf):
    return (encoded_pdf - train_pdf.mean()) / train_pdf.std(ddof=0).replace(0, 1)


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def _cells_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

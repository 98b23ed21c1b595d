"""Adding up the fixed-size count matrices of many tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A task's non-zero counts, by their position in the flattened matrix.
CELL_SCHEMA = "cell long, n double"


def aggregate_matrix(cells: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum rows of ``CELLS`` by an aggregation, so that only the one final matrix is collected."""
    summed = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(shape)
    matrix.flat[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    return matrix

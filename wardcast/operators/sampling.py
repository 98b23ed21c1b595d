"""Stratified splits and folds with exact sizes, without shuffling or sorting any rows.

A seeded 64-bit hash of each row's key gives every class a random order that does not depend on
partitioning or row order. Each split is a contiguous hash range. A few counting passes find the
boundary hash of each split. Rows are then assigned by comparing their hash with those constants,
so the assignment is deterministic across task retries.

Keys must be unique. Distinct integer keys never collide.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.errors import TrainingDataError

# The study's random seed, test fraction and number of cross-validation folds.
SEED = 42
TEST_FRACTION = 0.20
NUM_FOLDS = 5

TRAIN = "train"
TEST = "test"

_DRAW_BITS = 64

# Each pass narrows a search by a factor of 2,048 and collects at most that many counts for it.
_BITS_PER_PASS = 11

ClassSizes = Mapping[int, int]


def stratified_split(
    df: DataFrame,
    key: str,
    test_share: float = TEST_FRACTION,
    folds: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') with the class sizes from ``train_class_sizes``.

    If ``folds`` is set, also add ``fold`` as ``stratified_kfold`` would for the training rows, at
    no extra cost; it is null for test rows. Setting ``folds`` does not change the split.
    """
    return stratified_split_with_counts(df, key, test_share, folds, seed)[0]


def stratified_split_with_counts(
    df: DataFrame,
    key: str,
    test_share: float = TEST_FRACTION,
    folds: int | None = None,
    seed: int = SEED,
) -> tuple[DataFrame, ClassSizes]:
    """Return the ``stratified_split`` result and the class sizes counted while splitting."""
    n_folds = folds or 1

    def get_train_fold_sizes(sizes: ClassSizes) -> dict[int, list[int]]:
        return fold_sizes(train_class_sizes(sizes, test_share), n_folds)

    split_index, sizes = _assign_splits(df, key, seed, get_train_fold_sizes)
    is_train = F.col("_part") < n_folds
    split_columns = {"split": F.when(is_train, TRAIN).otherwise(TEST)}
    if folds:
        split_columns["fold"] = F.when(is_train, F.col("_part"))
    return (
        df.withColumn("_part", split_index).withColumns(split_columns).drop("_part"),
        sizes,
    )


def stratified_kfold(
    df: DataFrame, key: str, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold``. Fold sizes differ by at most one, overall and per class."""
    fold, _ = _assign_splits(df, key, seed, partial(fold_sizes, folds=folds))
    return df.withColumn("fold", fold)


def train_class_sizes(
    sizes: ClassSizes, test_share: float = TEST_FRACTION
) -> dict[int, int]:
    """Return the number of training rows for each class.

    The test set size is rounded up. Training rows are allocated proportionally using the largest
    remainder method, with ties going to the lower label.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}.")
    n_rows = sum(sizes.values())
    n_train = n_rows - math.ceil(n_rows * Fraction(str(test_share)))
    exact_sizes = {
        label: Fraction(n_train * size, n_rows or 1) for label, size in sizes.items()
    }
    train_sizes = {
        label: math.floor(exact_size) for label, exact_size in exact_sizes.items()
    }
    by_remainder = sorted(
        sizes, key=lambda label: (train_sizes[label] - exact_sizes[label], label)
    )
    for label in by_remainder[: n_train - sum(train_sizes.values())]:
        train_sizes[label] += 1
    return train_sizes


def fold_sizes(sizes: ClassSizes, folds: int) -> dict[int, list[int]]:
    """Return each class's row count per fold, allocated round-robin continuing across classes."""
    offset, result = 0, {}
    for label, size in sorted(sizes.items()):
        result[label] = [
            len(range((fold - offset) % folds, size, folds)) for fold in range(folds)
        ]
        offset += size
    return result


@dataclass(frozen=True)
class _BoundarySearch:
    """Search state for a split boundary within one class.

    The boundary is at offset ``skip`` among the class's ``n_rows`` in the hash interval that starts
    at ``low`` and is ``2 ** bits`` wide.
    """

    label: int
    low: int
    bits: int
    n_rows: int
    skip: int

    @property
    def high(self) -> int:
        return self.low + 2**self.bits - 1

    @property
    def is_done(self) -> bool:
        return self.skip == 0 or self.bits == 0

    def narrowed(self, counts: Mapping[int, int], bits: int) -> _BoundarySearch:
        """Return the search narrowed to the subinterval in ``counts`` containing the boundary."""
        lower_bounds = sorted(low for low in counts if self.low <= low <= self.high)
        offsets = [0, *accumulate(counts[low] for low in lower_bounds)]
        index = bisect_right(offsets, self.skip) - 1
        low = lower_bounds[index]
        return _BoundarySearch(
            self.label, low, bits, counts[low], self.skip - offsets[index]
        )


def _assign_splits(
    df: DataFrame,
    key: str,
    seed: int,
    get_split_sizes: Callable[[ClassSizes], Mapping[int, Sequence[int]]],
) -> tuple[Column, ClassSizes]:
    """Return a split index column and the class sizes. Unallocated rows form one final split."""
    label = F.col("label")
    key_hash = F.xxhash64(F.lit(seed), key)
    hashed_df = df.select(label, key_hash.alias("draw"))
    bits = _DRAW_BITS - _BITS_PER_PASS
    counts = _interval_counts(hashed_df, bits)
    if None in counts:
        raise TrainingDataError("Rows without a label cannot be stratified.")

    sizes = {value: intervals.total() for value, intervals in counts.items()}
    searches = [
        _BoundarySearch(value, -(2**63), _DRAW_BITS, sizes[value], offset).narrowed(
            counts[value], bits
        )
        for value, split_sizes in get_split_sizes(sizes).items()
        for offset in accumulate(split_sizes)
        if offset < sizes[value]
    ]
    boundary_indicators = [
        ((label == boundary.label) & (key_hash >= boundary.low)).cast("int")
        for boundary in _resolve_boundaries(hashed_df, searches)
    ]
    return sum(boundary_indicators, F.lit(0)), sizes


def _resolve_boundaries(
    hashed_df: DataFrame, searches: Sequence[_BoundarySearch]
) -> Sequence[_BoundarySearch]:
    """Narrow all searches in shared passes until each interval starts at its split boundary."""
    while pending := [search for search in searches if not search.is_done]:
        few_rows_left = all(search.n_rows <= 2**_BITS_PER_PASS for search in pending)
        bits = 0 if few_rows_left else max(pending[0].bits - _BITS_PER_PASS, 0)
        predicates = [
            (F.col("label") == search.label)
            & F.col("draw").between(search.low, search.high)
            for search in pending
        ]
        counts = _interval_counts(hashed_df.filter(reduce(or_, predicates)), bits)
        searches = [
            search if search.is_done else search.narrowed(counts[search.label], bits)
            for search in searches
        ]
    return searches


def _interval_counts(hashed_df: DataFrame, bits: int) -> dict[int, Counter]:
    """Count rows per label in each hash interval of width ``2 ** bits``, keyed by lower bound."""
    counts = defaultdict(Counter)
    intervals = hashed_df.groupBy("label", F.shiftright("draw", bits)).count()
    for label, prefix, n_rows in intervals.collect():
        counts[label][prefix << bits] = n_rows
    return counts

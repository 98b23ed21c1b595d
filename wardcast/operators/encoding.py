"""Mode imputation and ordinal encoding for categorical columns."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardcast.operators.columns import by_name
from wardcast.operators.ordering import sort_by
from wardcast.operators.tallies import aggregate_by_column_value
from wardcast.scratch import materialize
from wardcast.session import create_small_df

log = logging.getLogger(__name__)

# Maximum number of categories collected to the driver and inlined as literals in a query plan.
INLINE_CATEGORIES = 1_000

_VOCABULARY_SCHEMA = (
    "column_name string, category string, code int, n bigint, is_mode boolean"
)
_VocabularyRow = Row("column_name", "category", "code", "n", "is_mode")


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null category in a single pass, returning (column_name, category, n)."""
    counts_df = aggregate_by_column_value(
        df, columns, "string", [F.count("*").alias("n")]
    )
    return counts_df.withColumnRenamed("value", "category")


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's mode and its count, breaking ties by ascending code-point order."""
    return (
        category_counts(df, columns)
        .groupBy("column_name")
        .agg(_mode_category().alias("mode"), F.max("n").alias("n"))
    )


def mode_impute(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls in string columns with the column's mode. All-null columns stay null."""
    modes = column_modes(df, columns).collect()
    return df.withColumns(
        {name: F.coalesce(by_name(name), F.lit(mode)) for name, mode, _ in modes}
    )


@dataclass(frozen=True)
class CategoryEncoder:
    """A fitted ordinal encoder for categorical columns.

    A column's k categories are encoded as 0 to k-1 in code-point order. Nulls get the code of the
    mode (0 if there is none), and unseen categories get k.

    The most frequent categories, usually all of them, are encoded with a map literal and need no
    join. A larger vocabulary is kept as a lookup table that is used only for rare categories, so
    the join has no skewed keys.
    """

    sizes: Mapping[str, int]
    frequent: Sequence[Row]
    stored: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        inline_limit: int = INLINE_CATEGORIES,
    ) -> CategoryEncoder:
        """Learn the category codes and mode of each column."""
        counts_df = category_counts(df, columns)
        top_categories = (
            counts_df.orderBy(F.desc("n")).limit(inline_limit + 1).collect()
        )
        if len(top_categories) > inline_limit:
            vocabulary_df = materialize(_index_high_cardinality(counts_df))
            encoder = cls.from_vocabulary(vocabulary_df, columns, inline_limit)
        else:
            encoder = cls._from_entries(
                _index_low_cardinality(top_categories, columns), columns
            )
        for name, size in encoder.sizes.items():
            if size == 0:
                log.warning(
                    "Column %s has no values and is coded as the constant 0", name
                )
        return encoder

    @classmethod
    def from_vocabulary(
        cls,
        vocabulary_df: DataFrame,
        columns: Sequence[str],
        inline_limit: int = INLINE_CATEGORIES,
    ) -> CategoryEncoder:
        """Build an encoder from a table in the format returned by ``vocabulary``."""
        limit = max(inline_limit, len(columns))
        top_categories = (
            vocabulary_df.orderBy(F.desc("is_mode"), F.desc("n"))
            .limit(limit + 1)
            .collect()
        )
        if len(top_categories) <= limit:
            return cls._from_entries(top_categories, columns)
        sizes = dict(vocabulary_df.groupBy("column_name").count().collect())
        return cls(
            {name: sizes.get(name, 0) for name in columns},
            top_categories[:limit],
            vocabulary_df,
        )

    @classmethod
    def _from_entries(
        cls, entries: Sequence[Row], columns: Sequence[str]
    ) -> CategoryEncoder:
        sizes = {
            name: sum(entry.column_name == name for entry in entries)
            for name in columns
        }
        return cls(sizes, entries)

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Return the fitted vocabulary as (column_name, category, code, n, is_mode) rows."""
        if self.stored is not None:
            return self.stored
        return create_small_df(spark, self.frequent, _VOCABULARY_SCHEMA)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace categories with codes and count each row's unseen categories in ``n_unseen``."""
        code_exprs, n_unseen = {}, F.lit(0)
        encoded_df = df.withColumns(
            {_code_column_name(name): self._inline_code(name) for name in self.sizes}
        )
        for name, size in self.sizes.items():
            entries = self._entries(name)
            if len(entries) < size:
                encoded_df = self._join_rare_codes(encoded_df, name)
            mode_code = next((entry.code for entry in entries if entry.is_mode), 0)
            is_missing = by_name(name).isNull()
            code = by_name(_code_column_name(name))
            code_exprs[name] = F.when(is_missing, mode_code).otherwise(
                F.coalesce(code, F.lit(size))
            )
            n_unseen += (~is_missing & code.isNull()).cast("int")
        return encoded_df.withColumns({**code_exprs, "n_unseen": n_unseen}).drop(
            *map(_code_column_name, self.sizes)
        )

    def _entries(self, name: str) -> list[Row]:
        """Return a column's inlined entries, most frequent first, as Spark scans maps linearly."""
        entries = [entry for entry in self.frequent if entry.column_name == name]
        return sorted(entries, key=lambda entry: (-entry.n, entry.code))

    def _inline_code(self, name: str) -> Column:
        pairs = chain.from_iterable(
            (entry.category, entry.code) for entry in self._entries(name)
        )
        code_map = F.create_map(*map(F.lit, pairs)).cast("map<string, int>")
        return code_map[by_name(name).cast("string")]

    def _join_rare_codes(self, encoded_df: DataFrame, name: str) -> DataFrame:
        category = by_name(name).cast("string")
        code = by_name(_code_column_name(name))
        # To avoid skew, rows that need no lookup get salted join keys that never match.
        salted_key = F.concat(
            F.lit("#"), F.xxhash64(*map(by_name, encoded_df.columns)).cast("string")
        )
        join_key = F.coalesce(
            F.when(code.isNull(), F.concat(F.lit("="), category)), salted_key
        )
        lookup_df = self.stored.filter(F.col("column_name") == name).select(
            F.concat(F.lit("="), "category").alias("_wanted"),
            F.col("code").alias("_rare_code"),
        )
        joined_df = encoded_df.withColumn("_wanted", join_key).join(
            lookup_df, "_wanted", "left"
        )
        resolved_df = joined_df.withColumn(
            _code_column_name(name), F.coalesce(code, "_rare_code")
        )
        return resolved_df.drop("_wanted", "_rare_code")


def _code_column_name(name: str) -> str:
    return f"_code_{name}"


def _mode_category() -> Column:
    return F.min_by("category", F.struct(-F.col("n"), "category"))


def _index_low_cardinality(counts: Sequence[Row], columns: Sequence[str]) -> list[Row]:
    entries = []
    for name in columns:
        frequencies = dict(
            sorted((row.category, row.n) for row in counts if row.column_name == name)
        )
        mode = max(frequencies, key=frequencies.get, default=None)
        entries += [
            _VocabularyRow(name, category, code, n, category == mode)
            for code, (category, n) in enumerate(frequencies.items())
        ]
    return entries


def _index_high_cardinality(counts_df: DataFrame) -> DataFrame:
    numbered_df = sort_by(counts_df, ["column_name", "category"], "position")
    column_stats_df = numbered_df.groupBy("column_name").agg(
        F.min("position").alias("first_position"), _mode_category().alias("mode")
    )
    return numbered_df.join(F.broadcast(column_stats_df), "column_name").select(
        "column_name",
        "category",
        (F.col("position") - F.col("first_position")).cast("int").alias("code"),
        "n",
        (F.col("category") == F.col("mode")).alias("is_mode"),
    )

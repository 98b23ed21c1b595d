"""Operators on column names. They look only at the schema and start no job."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.errors import SchemaError
from wardcast.functions.text import WHITESPACE


@dataclass(frozen=True)
class Alias:
    """A canonical column name and its known spellings, in normalised form.

    The ``last_resort`` name stands for the column only in a table that has none of ``spellings``.
    """

    name: str
    spellings: tuple[str, ...]
    last_resort: str | None = None


def by_name(name: str) -> Column:
    """The column of exactly this name, even if it holds dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case every column name, and turn each space into an underscore."""
    return _rename_columns(
        df, [name.strip(WHITESPACE).lower().replace(" ", "_") for name in df.columns]
    )


def rename_aliases(df: DataFrame, aliases: Iterable[Alias]) -> DataFrame:
    """Give columns with a known spelling their canonical name."""
    names = df.columns
    for alias in aliases:
        is_present = any(name in names for name in (alias.name, *alias.spellings))
        known = alias.spellings if is_present else [alias.last_resort]
        names = [alias.name if name in known else name for name in names]
    return _rename_columns(df, names)


def ensure_columns(
    df: DataFrame,
    required: Sequence[str] = (),
    optional: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fail if a required column is absent; add absent optional ones, by name and type, as null."""
    absent = [name for name in required if name not in df.columns]
    if absent:
        raise SchemaError(
            f"Required columns {absent} are absent; the table has {df.columns}."
        )
    added = {
        name: F.lit(None).cast(data_type)
        for name, data_type in (optional or {}).items()
        if name not in df.columns
    }
    return df.withColumns(added) if added else df


def get_existing_columns(df: DataFrame, wanted: Iterable[str]) -> list[str]:
    """The wanted column names that the table has, in the wanted order."""
    return [name for name in wanted if name in df.columns]


def select_existing_columns(df: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """Keep the wanted columns that exist, in the wanted order, and drop all others."""
    return df.select([by_name(name) for name in get_existing_columns(df, wanted)])


def _rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    repeated = sorted(name for name, uses in Counter(names).items() if uses > 1)
    if repeated:
        raise SchemaError(
            f"Several of the columns {df.columns} resolve to each of {repeated}."
        )
    return df if names == df.columns else df.toDF(*names)

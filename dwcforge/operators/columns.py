"""Projection operators: renames, constants, drops and output field lists."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .frame import Columns, rebuild, replace_or_append


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all at once by exact name; absent keys are ignored."""
    if not mapping:
        return df
    return rebuild(df, lambda c: [(mapping.get(n, n), col) for n, col in c.passthrough()])


def constant_columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Set each column to a constant on every row, overwriting existing values."""
    if not defaults:
        return df

    def build(c: Columns):
        out = c.passthrough()
        for name, value in defaults.items():
            replace_or_append(out, name, F.lit(value))
        return out

    return rebuild(df, build)


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the listed columns that exist, by exact name."""
    gone = set(columns or ())
    if not gone & set(df.columns):
        return df
    return rebuild(df, lambda c: [(n, col) for n, col in c.passthrough() if n not in gone])


def drop_unmapped_columns(df: DataFrame, unmapped: Iterable[str] | None = None) -> DataFrame:
    """Drop a source's configured unmapped list; an empty list changes nothing."""
    return drop_columns(df, unmapped or ())


def select_output_fields(df: DataFrame, fields: Iterable[str] | None) -> DataFrame:
    """Keep the listed fields that exist, in list order; an empty list keeps all."""
    fields = list(fields or ())
    if not fields:
        return df

    def build(c: Columns):
        return [(f, c[f]) for f in fields if f in c]

    return rebuild(df, build)


def empty_extension(spark: SparkSession, columns: Iterable[str], key: str = "occurrenceID") -> DataFrame:
    """A zero-row media table with the given string columns plus the key."""
    names = list(dict.fromkeys(columns))
    if key not in names:
        names.append(key)
    schema = StructType([StructField(n, StringType(), True) for n in names])
    return spark.createDataFrame([], schema)


def ensure_extension(
    spark: SparkSession,
    media: DataFrame | None,
    mapped_columns: Iterable[str],
    key: str = "occurrenceID",
) -> DataFrame:
    """An absent media source becomes an empty table of the mapped columns.

    A present source keeps its own schema even when it has no rows; checking
    for rows is left to the sinks, so this operator starts no job.
    """
    if media is None:
        return empty_extension(spark, mapped_columns, key)
    return media

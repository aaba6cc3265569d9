"""Value-cleaning operators: whitespace, prefixes, identifiers, tokens and moves.

Each operator is one projection. Operators that recipes chain on the same
column (whitespace, token stripping, placeholder replacement, null clean-up)
mention their input once, so optimized plans stay small.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import (
    OUTPUT_NULL_WORDS,
    fill_and_replace,
    fill_and_replace_sql,
    pad_two,
    squash_whitespace,
    squash_whitespace_sql,
    strip_token,
)
from .frame import Columns, chosen, quoted, rebuild, replace_or_append, require, with_exact, with_sql

log = logging.getLogger(__name__)

# Names found in a country column that are continents or oceans.
CONTINENTS = ("Africa", "Antarctica", "Asia", "Europe", "North America", "Oceania", "South America")
OCEANS = ("Pacific Ocean", "Atlantic Ocean", "Indian Ocean", "Arctic Ocean", "Southern Ocean")


def clean_whitespace(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim and collapse whitespace runs in every string column (or the listed ones)."""

    def upd(c: Columns):
        chosen = list(columns) if columns is not None else c.string_names()
        return {n: squash_whitespace(c[n]) for n in chosen if n in c and c.is_string(n)}

    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    chosen = [n for n in (columns if columns is not None else strings) if n in strings]
    return with_sql(df, {n: squash_whitespace_sql(quoted(n)) for n in chosen}, upd)


def add_prefix(df: DataFrame, column: str, prefix: str | Column) -> DataFrame:
    """Prefix values that are neither null nor ''; others stay.

    ``prefix`` is a text, or a Column over the input for a per-row prefix.
    """
    if column not in df.columns:
        log.warning("add_prefix: column %r absent, step skipped", column)
        return df

    def upd(c: Columns):
        v = c[column].cast("string")
        p = prefix if isinstance(prefix, Column) else F.lit(prefix)
        return {column: F.when(v != "", F.concat(p, v)).otherwise(v)}

    return with_exact(df, upd)


def occurrence_id(
    df: DataFrame,
    parts: Sequence[str] = ("institutionCode", "collectionCode", "catalogNumber"),
    target: str = "occurrenceID",
    null_text: str = "nan",
) -> DataFrame:
    """Join the parts with ':' into the first column; a null part prints as ``null_text``."""
    require(df, parts, KeyError, "occurrence_id")

    def build(c: Columns):
        value = F.concat_ws(":", *[F.coalesce(c[p].cast("string"), F.lit(null_text)) for p in parts])
        rest = [(n, col) for n, col in c.passthrough() if n != target]
        return [(target, value)] + rest

    return rebuild(df, build)


def trim_value(df: DataFrame, column: str, value: str, only: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """Strip ``value`` (its last character repeatable) and adjacent whitespace from both ends.

    With ``only``, for example ``{"collection": ["birds"]}``, other rows keep their value.
    """
    require(df, [column], ValueError, "trim_value")

    def upd(c: Columns):
        trimmed = strip_token(c[column], value)
        return {column: F.when(chosen(c, only), trimmed).otherwise(c[column]) if only else trimmed}

    return with_exact(df, upd)


def replace_values(
    df: DataFrame,
    columns: str | Iterable[str],
    to_replace: str | Iterable[str],
    value: str = "",
) -> DataFrame:
    """Whole cells equal to a placeholder, and every null cell, become ``value``."""
    columns = [columns] if isinstance(columns, str) else list(columns)
    tokens = [to_replace] if isinstance(to_replace, str) else list(to_replace)
    require(df, columns, ValueError, "replace_values")
    return with_exact(df, lambda c: {n: fill_and_replace(c[n], tokens, value) for n in columns})


def normalize_nulls(df: DataFrame, words: Iterable[str] = OUTPUT_NULL_WORDS) -> DataFrame:
    """In every string column, null and the null-like words become ''."""
    words = list(words)
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return with_sql(
        df,
        {n: fill_and_replace_sql(quoted(n), words, "") for n in strings},
        lambda c: {n: fill_and_replace(c[n], words, "") for n in c.string_names()},
    )


def move_entities(df: DataFrame, source: str, target: str, entities: Iterable[str]) -> DataFrame:
    """Where ``source`` holds one of the entities, move it to ``target`` and leave ''."""
    require(df, [source], KeyError, "move_entities")
    entities = list(entities)

    def build(c: Columns):
        src = c[source]
        hit = src.isin(*entities)
        old_target = c[target] if target in c else F.lit(None).cast("string")
        out = c.passthrough()
        replace_or_append(out, target, F.when(hit, src).otherwise(old_target))
        replace_or_append(out, source, F.when(hit, F.lit("")).otherwise(src))
        return out

    return rebuild(df, build)


def move_continents(df: DataFrame, source: str = "country", target: str = "continent") -> DataFrame:
    """Continent names in the country column move to ``continent``."""
    return move_entities(df, source, target, CONTINENTS)


def move_oceans(df: DataFrame, source: str = "country", target: str = "waterBody") -> DataFrame:
    """Ocean names in the country column move to ``waterBody``."""
    return move_entities(df, source, target, OCEANS)


def fossil_fields(
    df: DataFrame,
    locality_name: str = "LocalityName",
    site_name: str = "SiteName",
    month: str = "month",
    day: str = "day",
    modified: str = "modified",
) -> DataFrame:
    """Fossil locality ``name - site``, zero-padded month and day, createdDate from modified."""
    require(df, [month, day, modified], KeyError, "fossil_fields")

    def upd(c: Columns):
        out = {}
        if locality_name in c and site_name in c:
            out["locality"] = F.concat(c[locality_name], F.lit(" - "), c[site_name])
        else:
            log.info("fossil_fields: %r or %r absent, locality not built", locality_name, site_name)
        out[month] = pad_two(F.coalesce(c[month].cast("string"), F.lit("")))
        out[day] = pad_two(F.coalesce(c[day].cast("string"), F.lit("")))
        out["createdDate"] = c[modified]
        return out

    return with_exact(df, upd)

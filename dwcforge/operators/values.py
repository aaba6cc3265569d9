"""Operators that standardise values: vocabularies, merges, dates, coordinates, JSON, lists."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.coordinates import dms_text, regular_dms_text
from ..functions.dates import date_part, normalize_timestamp_text, partial_date_from_parts
from ..functions.similarity import reaches_score
from ..functions.text import regex_literal, strip_whitespace
from ..functions.vocabulary import LIFE_STAGE_VOCABULARY, SEX_VOCABULARY, vocabulary_label
from .frame import Columns, needs_exact_names, quoted, require, with_exact

log = logging.getLogger(__name__)

_TMP = "__dwcforge_tmp"


def _label_distinct(df: DataFrame, value: str, label: str, lowered_of, vocabulary, threshold: int,
                    fallback: str, lower_spellings: bool) -> DataFrame:
    """Labels for each distinct ``value`` of ``df``, joined back onto every row.

    Matching runs once per distinct value; the distinct values come from an
    aggregation combined on every map task, and the label table, one row per
    distinct value, is joined back by value. AQE broadcasts it when its
    measured size allows and otherwise shuffles, splitting a hot value.
    """
    values = df.select(F.col(quoted(value)).alias("__v")).distinct()
    labels = values.select(
        "__v", vocabulary_label(F.col("__v"), lowered_of(F.col("__v")), vocabulary, threshold, fallback, lower_spellings)
        .alias("__label")
    )
    joined = df.join(labels, F.col(quoted(value)) == F.col("__v"), "left").drop("__v")
    return joined.withColumnRenamed("__label", label) if label not in df.columns else joined.withColumn(
        label, F.col("__label")
    ).drop("__label")


def standardize_sex(df: DataFrame, column: str = "sex", target: str = "sex_p", threshold: int = 60) -> DataFrame:
    """Trim ``sex`` (null gives '') and add a controlled label in ``target``.

    Exact case-sensitive hit first; else the best lower-cased similarity above
    ``threshold``; else ``Unknown``. Blank gives ''. Each distinct value is
    matched once.
    """
    require(df, [column], KeyError, "standardize_sex")
    step = with_exact(df, lambda c: {column: strip_whitespace(F.coalesce(c[column].cast("string"), F.lit("")))})
    if needs_exact_names(step.columns + [target, "__v", "__label"]):
        step = with_exact(step, lambda c: {_TMP: F.lower(c[column])})
        return with_exact(
            step, lambda c: {target: vocabulary_label(c[column], c[_TMP], SEX_VOCABULARY, threshold, "Unknown", True)}
        ).drop(_TMP)
    return _label_distinct(step, column, target, F.lower, SEX_VOCABULARY, threshold, "Unknown", True)


def standardize_life_stage(df: DataFrame, column: str = "lifeStage", threshold: int = 80) -> DataFrame:
    """Rewrite life stage in place: trimmed, lower-cased, exact or best fuzzy hit above ``threshold``, else ''.

    Each distinct value is matched once.
    """
    require(df, [column], KeyError, "standardize_life_stage")
    step = with_exact(
        df, lambda c: {column: F.lower(strip_whitespace(F.coalesce(c[column].cast("string"), F.lit(""))))}
    )
    if needs_exact_names(step.columns + ["__v", "__label"]):
        return with_exact(
            step, lambda c: {column: vocabulary_label(c[column], c[column], LIFE_STAGE_VOCABULARY, threshold, "", False)}
        )
    return _label_distinct(step, column, column, lambda v: v, LIFE_STAGE_VOCABULARY, threshold, "", False)


def standardize_sex_and_life_stage(
    df: DataFrame, sex: str = "sex", sex_target: str = "sex_p", life_stage: str = "lifeStage"
) -> DataFrame:
    """``standardize_sex`` and ``standardize_life_stage`` in one pass over the distinct values of both columns.

    One table holds a label for each distinct (column, value), and both columns look
    up theirs in it, so the input is read once for the labels and once for the rows.
    """
    require(df, [sex, life_stage], KeyError, "standardize_sex_and_life_stage")
    text = {
        sex: lambda c: strip_whitespace(F.coalesce(c[sex].cast("string"), F.lit(""))),
        life_stage: lambda c: F.lower(strip_whitespace(F.coalesce(c[life_stage].cast("string"), F.lit("")))),
    }
    step = with_exact(df, lambda c: {name: value(c) for name, value in text.items()})
    if needs_exact_names([*step.columns, sex_target, "__k", "__label"]):
        return standardize_life_stage(standardize_sex(step, sex, sex_target), life_stage)
    # The column's mark is part of the key, so both lookups join the very same table.
    keys = {name: F.concat(F.lit(mark), F.col(quoted(name))) for name, mark in ((sex, "s"), (life_stage, "l"))}
    marked = step.select(F.explode(F.array(*keys.values())).alias("__k")).distinct()
    value = F.substring("__k", 2, 1 << 30)
    labels = marked.select(
        "__k",
        F.when(F.col("__k").startswith("s"), vocabulary_label(value, F.lower(value), SEX_VOCABULARY, 60, "Unknown", True))
        .otherwise(vocabulary_label(value, value, LIFE_STAGE_VOCABULARY, 80, "", False)).alias("__label"),
    )
    for name, target in ((sex, sex_target), (life_stage, life_stage)):
        joined = step.join(labels, keys[name] == F.col("__k"), "left").drop("__k")
        step = joined.withColumn(target, F.col("__label")).drop("__label")
    return step


def fuzzy_merge_columns(df: DataFrame, first: str, second: str, target: str, threshold: int = 80) -> DataFrame:
    """Equal values give one; a case-sensitive score >= ``threshold`` gives the second; else both."""
    require(df, [first, second], KeyError, "fuzzy_merge_columns")
    step = with_exact(
        df,
        lambda c: {
            _TMP + "a": F.coalesce(c[first].cast("string"), F.lit("")),
            _TMP + "b": F.coalesce(c[second].cast("string"), F.lit("")),
        },
    )

    def upd(c: Columns):
        a, b = c[_TMP + "a"], c[_TMP + "b"]
        joined = strip_whitespace(F.concat(a, F.lit(" "), b))
        return {
            target: F.when(a == b, a).when(reaches_score(a, b, threshold), b).otherwise(joined)
        }

    return with_exact(step, upd).drop(_TMP + "a", _TMP + "b")


def partial_date(df: DataFrame, year: str, month: str, day: str, target: str = "eventDate") -> DataFrame:
    """ISO partial date from year, month and day text: Y-MM-DD, Y-MM, Y or ''."""
    require(df, [year, month, day], KeyError, "partial_date")
    parts = [_TMP + "y", _TMP + "m", _TMP + "d"]
    step = with_exact(df, lambda c: dict(zip(parts, [date_part(c[year]), date_part(c[month]), date_part(c[day])])))

    def upd(c: Columns):
        return {target: partial_date_from_parts(c[parts[0]], c[parts[1]], c[parts[2]])}

    return with_exact(step, upd).drop(*parts)


def normalize_timestamp(df: DataFrame, column: str, extra_formats: tuple[str, ...] = ()) -> DataFrame:
    """Rewrite recognised date/time text to ISO UTC milliseconds; keep other text as it came.

    ``extra_formats`` adds explicit Spark datetime patterns for other notations.
    """
    if column not in df.columns:
        log.warning("normalize_timestamp: column %r absent, step skipped", column)
        return df
    return with_exact(df, lambda c: {column: normalize_timestamp_text(c[column], tuple(extra_formats))})


def dms_coordinates(
    df: DataFrame, degrees: str, minutes: str, seconds: str, direction: str, target: str
) -> DataFrame:
    """Assemble D°, M', S'' and direction into one verbatim coordinate text."""
    require(df, [degrees, minutes, seconds, direction], KeyError, "dms_coordinates")
    return with_exact(df, lambda c: {target: dms_text(c[degrees], c[minutes], c[seconds], c[direction])})


def normalize_coordinates(df: DataFrame, column: str, target: str = "verbatimCoordinates") -> DataFrame:
    """Rewrite DMS tokens of free coordinate text into ``target``; null gives ''."""
    require(df, [column], KeyError, "normalize_coordinates")
    return with_exact(df, lambda c: {target: regular_dms_text(c[column])})


def dynamic_properties(df: DataFrame, columns: Iterable[str], target: str = "dynamicProperties") -> DataFrame:
    """Compact JSON object of the listed columns, in list order, leaving out blanks and absent columns."""
    wanted = list(dict.fromkeys(columns))

    def upd(c: Columns):
        present = [n for n in wanted if n in c]
        if not present:
            return {target: F.lit("{}")}
        fields = []
        for n in present:
            v = c[n]
            fields.append((F.nullif(v, F.lit("")) if c.is_string(n) else v).alias(n))
        return {target: F.to_json(F.struct(*fields))}

    return with_exact(df, upd)


def split_and_explode(
    df: DataFrame, column: str, delimiter: str, position: str | None = None
) -> DataFrame:
    """One row per trimmed piece, in order; empty pieces stay and null stays as one row.

    A one-character delimiter is literal, a longer one a regular expression.
    ``position``, if given, names a 1-based piece-number column.
    """
    require(df, [column], ValueError, "split_and_explode")
    pattern = regex_literal(delimiter) if len(delimiter) == 1 else delimiter
    pos_name, val_name = _TMP + "pos", _TMP + "val"

    cols = Columns(df)
    exploded = cols.frame.select(
        "*", F.posexplode_outer(F.split(cols[column].cast("string"), pattern, -1)).alias(pos_name, val_name)
    )
    idx = cols.names.index(column)
    out = []
    for i, n in enumerate(cols.names):
        if i == idx:
            out.append(strip_whitespace(F.col(val_name)).alias(n))
        else:
            out.append(F.col(quoted(cols.temp[i])).alias(n))
    if position:
        out.append((F.coalesce(F.col(pos_name), F.lit(0)) + 1).cast("long").alias(position))
    return exploded.select(*out)


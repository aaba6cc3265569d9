"""Row filters. All are narrow: they push into the scan where Catalyst can."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frame import Columns, chosen

log = logging.getLogger(__name__)


def _col(df: DataFrame, name: str):
    cols = Columns(df)
    return cols, cols[name]


def drop_empty_rows(df: DataFrame, column: str, only: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """Drop rows whose value is null or ''; whitespace-only values stay.

    With ``only``, for example ``{"collection": ["birds"]}``, other rows stay in any case.
    """
    if column not in df.columns:
        log.warning("drop_empty_rows: column %r absent, step skipped", column)
        return df
    cols, c = _col(df, column)
    filled = c.cast("string") != F.lit("")
    return cols.restore(cols.frame.where(filled | ~chosen(cols, only) if only else filled))


def _match_filter(df: DataFrame, column: str, pattern: str, keep: bool) -> DataFrame:
    if column not in df.columns:
        log.warning("string match: column %r absent, step skipped", column)
        return df
    cols, c = _col(df, column)
    hit = c.cast("string").rlike(pattern)
    cond = hit if keep else ~F.coalesce(hit, F.lit(False))
    return cols.restore(cols.frame.where(cond))


def select_matched_string(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows matching an unanchored, case-sensitive regular expression; nulls go."""
    return _match_filter(df, column, pattern, keep=True)


def drop_matched_string(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Drop rows matching the expression; null rows stay."""
    return _match_filter(df, column, pattern, keep=False)


def valid_media_rows(df: DataFrame, identifier: str = "identifier") -> DataFrame:
    """Media rows with a non-blank identifier; without the column, no rows."""
    if identifier not in df.columns:
        log.warning("valid_media_rows: column %r absent, extension omitted", identifier)
        return df.where(F.lit(False))
    return drop_empty_rows(df, identifier)

"""Degrees-minutes-seconds (DMS) coordinate text as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WS

# A DMS token: degrees, '°', optional minutes, "'", optional seconds, one or two
# "'", then a hemisphere letter; anything after the letter is dropped.
_NO_MINUTES = r"(?sU)^(\d+)°'(\d*)''?([NSEW]).*$"
_NO_SECONDS = r"(?sU)^(\d+)°(\d+)'''?([NSEW]).*$"
_FULL = r"(?sU)^(\d+)°(\d+)'(\d+)''?([NSEW]).*$"


def dms_text(degrees: Column, minutes: Column, seconds: Column, direction: Column) -> Column:
    """Join D°, M', S'' and the direction with spaces; null parts and an empty direction go."""
    return F.concat_ws(
        " ",
        F.concat(degrees.cast("string"), F.lit("°")),
        F.concat(minutes.cast("string"), F.lit("'")),
        F.concat(seconds.cast("string"), F.lit("''")),
        F.nullif(direction.cast("string"), F.lit("")),
    )


def _regular_token(tok: Column) -> Column:
    # The three shapes exclude each other, and each rewrite is left alone by the
    # later patterns, so they can be applied one after another.
    step = F.regexp_replace(tok, _NO_MINUTES, "$1°$3")
    step = F.regexp_replace(step, _NO_SECONDS, "$1°$2'$3")
    return F.regexp_replace(step, _FULL, "$1°$2'$3''$4")


def regular_dms_text(c: Column) -> Column:
    """Rewrite each whitespace-separated DMS token to a regular form; null gives ''."""
    tokens = F.split(F.coalesce(c.cast("string"), F.lit("")), WS + "+", -1)
    kept = F.filter(tokens, lambda t: t != "")
    return F.array_join(F.transform(kept, _regular_token), " ")

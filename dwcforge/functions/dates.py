"""Date expressions: ISO partial dates and timestamp normalisation.

``normalize_timestamp_text`` rewrites recognised date and time text into
``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC and keeps anything else exactly as it came.
It does not depend on the session time zone: text without an offset gets an
explicit ``+00:00`` before parsing, the parsed instant is moved onto a
zone-less timestamp by adding its epoch microseconds to the zone-less epoch,
and only zone-less values are formatted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WS, drop_point_zero, pad_two

ISO_UTC_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

# Shapes of recognised text and the one pattern each is parsed with. Text is
# routed by shape first, so a value costs at most one parse attempt. Every
# pattern ends in an offset; text without one gets "+00:00" appended.
_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_OFFSET_COLON = r"(?:Z|[+-][0-9]{2}:[0-9]{2})$"
_OFFSET_PLAIN = r"[+-][0-9]{4}$"
_FRACTION = "[.SSSSSSSSS]"

# Characters removed before parsing: no-break space, zero-width space, BOM.
_INVISIBLE = "[\u00a0\u200b\ufeff]"


def _parse_instant(text: Column, extra_formats: tuple[str, ...] = ()) -> Column:
    """Parse cleaned text to an instant (zone-aware timestamp), or null.

    ``extra_formats`` are Spark datetime patterns without an offset, tried in
    order (as UTC) on text that matches none of the built-in shapes.
    """
    utc = F.concat(text, F.lit("+00:00"))

    def parse(value: Column, pattern: str) -> Column:
        return F.try_to_timestamp(value, F.lit(pattern))

    branches = []
    for sep, sep_pattern in ((" ", " "), ("T", "'T'")):
        prefix = _DATE + sep
        base = f"yyyy-M-d{sep_pattern}H:m:s{_FRACTION}"
        branches += [
            (text.rlike(prefix + ".*" + _OFFSET_COLON), parse(text, base + "XXX")),
            (text.rlike(prefix + ".*" + _OFFSET_PLAIN), parse(text, base + "XX")),
            (text.rlike(prefix), parse(utc, base + "XXX")),
        ]
    branches += [
        (text.rlike(_DATE + "$"), parse(utc, "yyyy-M-dXXX")),
        (text.rlike(r"^[0-9]{4}-[0-9]{1,2}$"), parse(utc, "yyyy-MXXX")),
        (text.rlike(r"^[0-9]{4}$"), parse(utc, "yyyyXXX")),
    ]
    out = F.when(branches[0][0], branches[0][1])
    for cond, value in branches[1:]:
        out = out.when(cond, value)
    if extra_formats:
        out = out.otherwise(F.coalesce(*[parse(utc, f + "XXX") for f in extra_formats]))
    return out


def instant_to_utc_text(instant: Column) -> Column:
    """Format an instant as yyyy-MM-ddTHH:mm:ss.SSSZ in UTC, whatever the session zone."""
    wall = F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    )
    return F.date_format(wall, ISO_UTC_MILLIS)


def normalize_timestamp_text(c: Column, extra_formats: tuple[str, ...] = ()) -> Column:
    """Recognised dates become ISO UTC text; blank gives ''; other text stays as it came.

    ``extra_formats`` adds explicit patterns (e.g. ``"d/M/yyyy"``) for
    notations outside the built-in shapes; each value is parsed on its own.
    """
    raw = c.cast("string")
    trimmed = F.regexp_replace(raw, WS + r"+\z|\A" + WS + "+", "")
    cleaned = F.regexp_replace(trimmed, _INVISIBLE, "")
    parsed = _parse_instant(cleaned, tuple(extra_formats))
    return (
        F.when(raw.isNull() | (trimmed == ""), F.lit(""))
        .when(parsed.isNotNull(), instant_to_utc_text(parsed))
        .otherwise(raw)
    )


def date_part(c: Column) -> Column:
    """A year, month or day text: null gives '', a final '.0' goes, then trimmed."""
    text = drop_point_zero(F.coalesce(c.cast("string"), F.lit("")))
    return F.regexp_replace(text, WS + r"+\z|\A" + WS + "+", "")


def partial_date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Longest known prefix: Y-MM-DD, Y-MM, Y or ''. Inputs must be cleaned parts."""
    m2 = pad_two(month)
    d2 = pad_two(day)
    return (
        F.when((year != "") & (month != "") & (day != ""), F.concat_ws("-", year, m2, d2))
        .when((year != "") & (month != ""), F.concat_ws("-", year, m2))
        .when(year != "", year)
        .otherwise(F.lit(""))
    )


def date_precision(year: Column, month: Column, day: Column) -> Column:
    """'day', 'month', 'year' or 'none' for cleaned year, month and day parts."""
    return (
        F.when((year != "") & (month != "") & (day != ""), F.lit("day"))
        .when((year != "") & (month != ""), F.lit("month"))
        .when(year != "", F.lit("year"))
        .otherwise(F.lit("none"))
    )

"""Native text expressions shared by the cleaning operators.

Every function returns a Column built from built-in Spark functions, so it stays
inside whole-stage code generation. Functions meant to be chained mention their
input column once, which keeps optimized plans small when a recipe rewrites the
same column many times.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One whitespace character: Unicode White_Space plus the four information
# separators U+001C..U+001F, which Python's str methods also treat as space.
# U+200B and U+FEFF are not whitespace.
WS = r"(?U)[\s\x1c-\x1f]"
WS_CLASS = r"[\s\x1c-\x1f]"

# Whole-cell values that a delimited reader turns into null.
READ_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Whole-cell words that the output clean-up turns into the empty string.
OUTPUT_NULL_WORDS = ("None", "none", "NaN", "nan", "null", "NULL", "Null")


def regex_literal(text: str) -> str:
    """Escape text so that a Java regular expression matches it literally."""
    out = []
    for ch in text:
        if ch.isalnum() or ch == "_" or ord(ch) > 127:
            out.append(ch)
        elif ch == "\n":
            out.append(r"\n")
        elif ch == "\t":
            out.append(r"\t")
        elif ch == "\r":
            out.append(r"\r")
        elif ch == " ":
            out.append(" ")
        else:
            out.append("\\" + ch)
    return "".join(out)


def replacement_literal(text: str) -> str:
    """Escape text for use as a regexp_replace replacement string."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def whole_cell_any(tokens: Iterable[str]) -> str:
    """A pattern matching a whole value equal to any of the tokens."""
    alts = "|".join(regex_literal(t) for t in tokens)
    return r"\A(?:" + alts + r")\z"


def sql_text(text: str) -> str:
    """A Spark SQL raw string literal holding ``text`` exactly."""
    if "'" in text:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "r'" + text + "'"


def squash_whitespace_sql(col_sql: str) -> str:
    """SQL form of ``squash_whitespace``."""
    collapsed = f"regexp_replace({col_sql}, {sql_text(WS + '+')}, ' ')"
    return f"regexp_replace({collapsed}, {sql_text(r'\A | \z')}, '')"


def fill_and_replace_sql(col_sql: str, tokens: Iterable[str], value: str) -> str:
    """SQL form of ``fill_and_replace`` for a string column."""
    filled = f"coalesce({col_sql}, {sql_text(value)})"
    tokens = list(tokens)
    if not tokens:
        return filled
    return f"regexp_replace({filled}, {sql_text(whole_cell_any(tokens))}, {sql_text(replacement_literal(value))})"


def squash_whitespace(c: Column) -> Column:
    """Trim and collapse each run of Unicode whitespace to one space."""
    collapsed = F.regexp_replace(c, WS + "+", " ")
    return F.regexp_replace(collapsed, r"\A | \z", "")


def strip_whitespace(c: Column) -> Column:
    """Remove Unicode whitespace from both ends only."""
    return F.regexp_replace(c, WS + r"+\z|\A" + WS + "+", "")


def is_blank_text(c: Column) -> Column:
    """True when a value is null or the empty string (whitespace is not blank)."""
    return F.coalesce(c.cast("string") == F.lit(""), F.lit(True))


def fill_and_replace(c: Column, tokens: Iterable[str], value: str) -> Column:
    """Null, or a whole value equal to one of the tokens, becomes ``value``."""
    tokens = list(tokens)
    filled = F.coalesce(c.cast("string"), F.lit(value))
    if not tokens:
        return filled
    return F.regexp_replace(filled, whole_cell_any(tokens), replacement_literal(value))


def nulls_to_empty(c: Column) -> Column:
    """Null and the output null words become ''."""
    return fill_and_replace(c, OUTPUT_NULL_WORDS, "")


def read_tokens_to_null(c: Column) -> Column:
    """Whole values that a delimited reader treats as missing become null."""
    return F.when(~c.isin(*READ_NULL_TOKENS), c)


def strip_token(c: Column, token: str) -> Column:
    """Remove a token, with adjacent whitespace, from both ends of a value.

    Only the token's last character may repeat: token ``00`` matches ``0``
    followed by one or more ``0``. At each end one such match goes.
    """
    if not token:
        return c.cast("string")
    body = regex_literal(token[:-1]) + regex_literal(token[-1]) + "+"
    pattern = r"^" + WS + "*" + body + WS + r"*|" + WS + "*" + body + WS + r"*$"
    return F.regexp_replace(c.cast("string"), pattern, "")


def pad_two(c: Column) -> Column:
    """A one-character value gets a leading '0'; other values stay."""
    return F.regexp_replace(c, r"(?s)\A(.)\z", "0$1")


def drop_point_zero(c: Column) -> Column:
    """Remove one final '.0', as left by integer columns read as floats."""
    return F.regexp_replace(c, r"\.0$", "")

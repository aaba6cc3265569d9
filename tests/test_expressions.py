"""Native expressions: whitespace, token stripping, similarity, dates and coordinates."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dwcforge.functions.coordinates import regular_dms_text
from dwcforge.functions.dates import normalize_timestamp_text
from dwcforge.functions.similarity import lcs_length, reaches_score, similarity_score
from dwcforge.functions.text import squash_whitespace, strip_token


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whitespace_is_unicode_aware(spark):
    values = ["  foo  ", "bar \u00a0 baz", "  ", None, "a\x1cb\u2003c", "x\u200by", "\ttab\n"]
    assert _one(spark, values, squash_whitespace) == ["foo", "bar baz", "", None, "a b c", "x\u200by", "tab"]


def test_strip_token_repeats_only_last_character(spark):
    values = ["00", "0", "05", "10", "100", "000", "2020-00-00", " 00 ", None]
    got = _one(spark, values, lambda c: strip_token(c, "00"))
    assert got == ["", "0", "05", "10", "1", "", "2020-00-", "", None]
    assert _one(spark, ["1999--", "-", "a:b::"], lambda c: strip_token(c, "-")) == ["1999", "", "a:b::"]
    assert _one(spark, [": Lake :: ", "::"], lambda c: strip_token(c, ":")) == ["Lake", ""]


def _lcs(a: str, b: str) -> int:
    m = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            m[i + 1][j + 1] = m[i][j] + 1 if x == y else max(m[i][j + 1], m[i + 1][j])
    return m[-1][-1]


def _score(a: str, b: str) -> int:
    if a == b:
        return 100
    if not a or not b:
        return 0
    return round(100 * (2 * _lcs(a, b) / (len(a) + len(b))))


def test_similarity_known_values(spark):
    pairs = [("adults", "adult"), ("adulx", "adult"), ("abcde", "abcdx"), ("", "x"), ("", ""), ("okänd", "okänt")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(similarity_score(F.col("a"), F.col("b"))).collect()]
    assert got == [91, 80, 80, 0, 100, 80]


# The alphabet includes U+FFFF so the exact fallback path is exercised too.
@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.text("abcä\uffff", max_size=8), st.text("abcä\uffff", max_size=8)), min_size=1, max_size=25))
def test_similarity_matches_plain_lcs(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(similarity_score(F.col("a"), F.col("b"))).collect()]
    assert got == [_score(a, b) for a, b in pairs]


DATES = [
    ("2024-03", "2024-03-01T00:00:00.000Z"),
    ("2024-01-05 10:11:12.123999+02:00", "2024-01-05T08:11:12.123Z"),
    ("2002-08-10T01:34:45.984066+0530", "2002-08-09T20:04:45.984Z"),
    ("2020-09-16T09:40:37Z", "2020-09-16T09:40:37.000Z"),
    (" 2022-04-22\u200b", "2022-04-22T00:00:00.000Z"),
    ("2004-05-05\u00a0", "2004-05-05T00:00:00.000Z"),
    ("2017", "2017-01-01T00:00:00.000Z"),
    ("2003-1-5 1:2:3", "2003-01-05T01:02:03.000Z"),
    ("2024-02-30", "2024-02-30"),
    (" junk ", " junk "),
    ("\ufeff2014-06-20 21:36", "\ufeff2014-06-20 21:36"),
    ("09/08/2023", "09/08/2023"),
    ("00", "00"),
    ("2024-01-05+02:00", "2024-01-05+02:00"),
    (None, ""),
    ("", ""),
    ("   ", ""),
]


def test_timestamp_normalisation_ignores_session_zone(spark):
    values = [d for d, _ in DATES]
    expected = [e for _, e in DATES]
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _one(spark, values, normalize_timestamp_text) == expected, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def test_timestamp_normalisation_against_python(spark):
    """Every valid calendar date of one year round-trips through the normaliser."""
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(365)]
    values = [f"{d.year}-{d.month}-{d.day} 23:59:59.9999" for d in days]
    got = _one(spark, values, normalize_timestamp_text)
    assert got == [f"{d.isoformat()}T23:59:59.999Z" for d in days]


def test_dms_tokens_are_regularised(spark):
    values = ["59°'''N 18°3'5'E", "59°'15''N", "59°20'''N", "59°20'N", None, "  59°20'15''Nxx  foo"]
    got = _one(spark, values, regular_dms_text)
    assert got == ["59°N 18°3'5''E", "59°N", "59°20'N", "59°20'N", "", "59°20'15''N foo"]


def test_extra_formats_are_tried_for_other_notations(spark):
    values = ["09/08/2023", "31/02/2023", "2024-03", "junk"]
    got = _one(spark, values, lambda c: normalize_timestamp_text(c, ("d/M/yyyy",)))
    assert got == ["2023-08-09T00:00:00.000Z", "31/02/2023", "2024-03-01T00:00:00.000Z", "junk"]


def test_long_texts_share_the_same_characters_as_cell_by_cell(spark):
    make = random.Random(5)
    alphabet = "abcé𝔸0\\E\uffff]^"
    pairs = [
        ("".join(make.choices(alphabet, k=make.choice([0, 1, 61, 63, 130]))), "".join(make.choices(alphabet, k=n)))
        for n in (0, 1, 31, 32, 33, 61, 62, 63, 124, 125, 190) for _ in range(8)
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    found = df.select("a", "b", lcs_length(F.col("a"), F.col("b"))).collect()
    assert [r[2] for r in found] == [_lcs(r.a, r.b) for r in found]


def test_reaching_a_score_agrees_with_the_score(spark):
    make = random.Random(6)
    pairs = [("".join(make.choices("ab", k=make.randrange(9))), "".join(make.choices("ab", k=make.randrange(9)))) for _ in range(150)]
    a, b = F.col("a"), F.col("b")
    df = spark.createDataFrame(pairs, "a string, b string")
    for threshold in (0, 67, 80, 100):
        assert df.where(reaches_score(a, b, threshold) != (similarity_score(a, b) >= threshold)).count() == 0

"""Scalar cleaning functions against Python's own string semantics and the
documented parsing rules."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starledger.functions.dates import parse_timestamp, weekday_name
from starledger.functions.numbers import parse_number, truncate_to_int
from starledger.functions.text import MISSING_TOKENS, STRIP_CHARS, null_if_missing, strip_text, title_case


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    rows = df.select("i", fn(F.col("v")).alias("out")).collect()
    return [r["out"] for r in sorted(rows, key=lambda r: r["i"])]


def test_strip_set_is_python_whitespace():
    python_ws = {chr(c) for c in range(0x10000) if chr(c).isspace()} | {"\x1c", "\x1d", "\x1e", "\x1f"}
    assert set(STRIP_CHARS) == python_ws


_text = st.text(
    alphabet=st.sampled_from(list("aZ \u00e9-'\u2019 2(\u00df)\t\u00d1\u00f1\u00a0\u3000\u200b\u01c6\uff32\uff45.\nxyAb")),
    max_size=12,
)


@settings(max_examples=40, deadline=None)
@given(st.lists(_text, min_size=1, max_size=30))
def test_strip_and_title_match_python(spark, values):
    assert _apply(spark, strip_text, values) == [v.strip() for v in values]
    titled = _apply(spark, title_case, values)
    # Python's title() maps ß to "Ss" (a two-letter title form); Java keeps ß.
    expected = [v.title() for v in values]
    for got, want, v in zip(titled, expected, values):
        if "ß" not in v:
            assert got == want, v


def test_title_case_examples(spark):
    values = ["e-mail", "o'neil", "john's", "2nd", "gas (lpg)", "ＲＥＮＴ", "  mary-ann LEE"]
    assert _apply(spark, title_case, values) == ["E-Mail", "O'Neil", "John'S", "2Nd", "Gas (Lpg)", "Ｒｅｎｔ", "  Mary-Ann Lee"]


def test_missing_tokens(spark):
    values = list(MISSING_TOKENS) + ["", " ", "n.a.", "0", None]
    out = _apply(spark, null_if_missing, values)
    assert out[: len(MISSING_TOKENS) + 1] == [None] * (len(MISSING_TOKENS) + 1)
    assert out[len(MISSING_TOKENS) + 1:] == [" ", "n.a.", "0", None]


def test_parse_number(spark):
    cases = {
        "1,200.00": None, "$5": None, "NaN": None, "inf": None, "1e999": None, "0x10": None,
        "1d": None, "abc": None, "12..5": None, " 45.00 ": 45.0, "-5": -5.0, "0": 0.0, "1.": 1.0,
        ".5": 0.5, "\t7\t": 7.0, "+.5e-3": 0.0005, "1e3": 1000.0, " 5": None, "": None,
    }
    assert _apply(spark, parse_number, list(cases)) == list(cases.values())


def test_truncate_to_int(spark):
    cases = {
        "3.9": 3, "-0.5": 0, "-1.5": -1, "12.0": 12, "1e3": 1000, " 7 ": 7, "inf": 0, "two": 0,
        "9.3e18": 0, "-9.2e18": -9200000000000000000, "N/A": 0,
    }
    assert _apply(spark, truncate_to_int, list(cases)) == list(cases.values())


def test_parse_timestamp(spark):
    cases = {
        "2024-02-29 23:59:59.5": dt.datetime(2024, 2, 29, 23, 59, 59, 500000),
        "2024-01-05 09:00:00.123456": dt.datetime(2024, 1, 5, 9, 0, 0, 123456),
        "2024-01-05": dt.datetime(2024, 1, 5),
        "7/26/2023": dt.datetime(2023, 7, 26),
        "1/5/2024": dt.datetime(2024, 1, 5),
        "0001-01-01": dt.datetime(1, 1, 1),
        "9999-12-31 23:59:59": dt.datetime(9999, 12, 31, 23, 59, 59),
        "2024-03-10 02:30:00": dt.datetime(2024, 3, 10, 2, 30),
        "2024-02-30": None, "31/12/2024": None, "45296": None, "not a date": None,
        "2024-01-05T09:00:00": None, " 2024-01-05": None, "2024-01-05 24:00:00": None,
        "2024-01-05 09:00:60": None, "0000-01-01": None, "12345-01-01": None, "2024-1-5": None,
    }
    assert _apply(spark, parse_timestamp, list(cases)) == list(cases.values())


def test_parse_timestamp_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert _apply(spark, parse_timestamp, ["2024-03-10 02:30:00"]) == [dt.datetime(2024, 3, 10, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_weekday_name(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(7)]
    out = _apply(spark, weekday_name, days, "date")
    assert out == [d.strftime("%A") for d in days]
    assert not any(math.isnan(0) for _ in out)


def test_line_breaks_are_not_part_of_dates_or_numbers(spark):
    dates = ["2024-01-05", "2024-01-05 10:00:00", "1/5/2024"]
    for end in ("\n", "\r\n"):
        assert _apply(spark, parse_timestamp, [d + end for d in dates]) == [None] * 3
        assert _apply(spark, parse_number, ["12" + end, "1.5" + end]) == [None] * 2
    assert None not in _apply(spark, parse_timestamp, dates)


def test_quantities_outside_64_bits_are_zero(spark):
    values = ["9223372036854775808", "-9223372036854775808", "-1e19", "9223372036854774784"]
    assert _apply(spark, truncate_to_int, values) == [0, -(2**63), 0, 9223372036854774784]

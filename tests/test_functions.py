"""Shared column expressions against plain Python, over generated inputs."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.functions.columns import completed_years, minute_parts, season_of, strip_ws

dates = st.dates(min_value=dt.date(1950, 1, 1), max_value=dt.date(2030, 12, 31))


def python_age(born: dt.date, on: dt.date) -> int:
    return on.year - born.year - ((on.month, on.day) < (born.month, born.day))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(dates, dates), min_size=50, max_size=200))
def test_completed_years_and_season(spark, pairs):
    df = spark.createDataFrame(pairs, "born date, on date")
    got = df.select("born", "on", completed_years("born", "on").alias("age"), season_of("on").alias("season")).collect()
    for r in got:
        assert r["age"] == python_age(r["born"], r["on"])
        assert r["season"] == (r["on"].year if r["on"].month >= 7 else r["on"].year - 1)


def test_leap_day_birthdays(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2023, 2, 28)), (dt.date(2000, 2, 29), dt.date(2023, 3, 1)),
                                (dt.date(2000, 2, 29), dt.date(2024, 2, 29))], "born date, on date")
    assert [r[0] for r in df.select(completed_years("born", "on")).collect()] == [22, 23, 24]


minutes = st.one_of(
    st.integers(0, 130).map(str),
    st.tuples(st.integers(0, 130), st.integers(0, 15)).map(lambda t: f"{t[0]}+{t[1]}"),
    st.text(alphabet=" 0123456789+x.\t ", max_size=6),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(minutes, min_size=50, max_size=200))
def test_minute_parts(spark, raws):
    df = spark.createDataFrame([(m,) for m in raws], "raw string")
    base, extra, total = minute_parts("raw")
    for r in df.select("raw", base.alias("b"), extra.alias("e"), total.alias("t")).collect():
        text = r["raw"].strip()
        stoppage = re.fullmatch(r"(\d+)\+(\d+)", text)
        plain = re.fullmatch(r"\d+", text)
        if stoppage:
            assert (r["b"], r["e"], r["t"]) == (int(stoppage[1]), int(stoppage[2]), int(stoppage[1]) + int(stoppage[2]))
        elif plain:
            assert (r["b"], r["e"], r["t"]) == (int(text), None, int(text))
        else:
            assert (r["b"], r["e"], r["t"]) == (None, None, None)


def test_strip_ws_handles_unicode_space(spark):
    df = spark.createDataFrame([("  Name\tInner  Space \n",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_ws("s")).collect()] == ["Name\tInner  Space", "", None]

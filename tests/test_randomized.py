"""Randomized checks of column helpers and generators against plain-Python versions."""

from __future__ import annotations

import calendar
import datetime as dt
import html

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetscope.functions import html_escape, legacy_datetime_stamp, name_key, quote_name
from fleetscope.operators.backups import month_windows

FEW = settings(max_examples=6, deadline=None)


def python_stamp(t: dt.datetime) -> str:
    hour = t.hour % 12 or 12
    text = f"{t:%b} {t.day:>2} {t.year} {hour:>2}:{t:%M}{'AM' if t.hour < 12 else 'PM'}"
    return text.replace(" ", "_").replace(":", "_")


@FEW
@given(st.lists(st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 12, 31)), min_size=1, max_size=40))
def test_legacy_stamp_matches_python(spark, times):
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    got = [r[0] for r in df.select(legacy_datetime_stamp(F.col("t"))).collect()]
    assert got == [python_stamp(t) for t in times]


@FEW
@given(st.lists(st.text(max_size=30), min_size=1, max_size=40))
def test_text_helpers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(html_escape("s"), quote_name("s"), name_key("s")).collect()
    for (escaped, quoted, key), t in zip(got, texts):
        assert escaped == html.escape(t, quote=False)
        assert quoted == "[" + t.replace("]", "]]") + "]"
        assert key == t.rstrip(" ").lower()


def python_months(start: dt.date, end: dt.date) -> list[tuple]:
    out, y, m = [], start.year, start.month
    while start < end and dt.date(y, m, 1) < end:
        last = dt.date(y, m, calendar.monthrange(y, m)[1])
        name = f"Output-{calendar.month_name[m]}_{y:04d}.csv"
        out.append((dt.date(y, m, 1), last, f"BETWEEN {dt.date(y, m, 1):%Y-%m-%d} AND {last:%Y-%m-%d}", name))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


@FEW
@given(
    st.lists(
        st.tuples(st.dates(min_value=dt.date(1999, 1, 1), max_value=dt.date(2030, 12, 31)), st.integers(0, 800)),
        min_size=1,
        max_size=15,
    )
)
def test_month_windows_match_python(spark, ranges):
    rows = [(f"k{i}", s, s + dt.timedelta(days=d)) for i, (s, d) in enumerate(ranges)]
    df = spark.createDataFrame(rows, "range_key string, start_date date, end_date date")
    got = sorted(
        (r.range_key, r.month_start, r.month_end, r.label, r.file_name)
        for r in month_windows(df, keys=("range_key",)).collect()
    )
    expected = sorted((k, *m) for k, s, e in rows for m in python_months(s, e))
    assert got == expected

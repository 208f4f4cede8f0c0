"""Parsing dirty text: timestamps, dates, amounts, running times and id formats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkprep.functions.parsing import (
    LOWER_ID_PATTERN,
    finite,
    matches,
    parse_amount,
    parse_date,
    parse_timestamp,
    runtime_minutes,
    timestamp_text,
)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_timestamp_shapes(spark):
    texts = ["2021-03-04 05:06:07", "n/a", "", "2021-02-30 01:02:03", "2021/03/04 05:06:07",
             "2021-03-04T05:06:07", "2021-03-04 05:06:07.5", " 2021-03-04 05:06:07", "2021-03-04 24:00:00",
             "2021-03-04 05:06:07\n", None]
    got = [r[0] for r in one_column(spark, texts).select(parse_timestamp("v")).collect()]
    assert got == [dt.datetime(2021, 3, 4, 5, 6, 7)] + [None] * 10


def test_timestamp_keeps_wall_clock_in_a_gap(spark):
    # 02:30 on this day does not exist in New York (the session zone of the tests).
    got = one_column(spark, ["2021-03-14 02:30:00"]).select(parse_timestamp("v").cast("string")).first()[0]
    assert got == "2021-03-14 02:30:00"


def test_strict_timestamp_raises(spark):
    with pytest.raises(Exception):
        one_column(spark, ["n/a"]).select(parse_timestamp("v", strict=True)).collect()


def test_dates(spark):
    got = [r[0] for r in one_column(spark, ["2021-05-01", "2021-5-1", "2021-02-29", None]).select(parse_date("v")).collect()]
    assert got == [dt.date(2021, 5, 1), None, None, None]


@pytest.mark.parametrize(
    "text,amount",
    [("$84.00", 84.0), ("84", 84.0), (" $9.99 ", 9.99), ("$1,204.95", None), ("Free", None), ("1.5d", None),
     ("", None), ("$", None), ("NaN", None), ("$$12.50", 12.5), ("12.", None), (".5", None), (None, None)],
)
def test_amounts(spark, text, amount):
    assert one_column(spark, [text]).select(parse_amount("v")).first()[0] == amount


@pytest.mark.parametrize(
    "text,minutes",
    [("11 hrs and 5 mins", 665), ("42 mins", 42), ("1 hr", 60), ("2 hrs  and  1 min", 121), ("3 HRS AND 4 MINS", 184),
     ("5 hrs 6 mins", 306), ("and", None), ("", None), ("11hrs", None), ("Less than 1 minute", None),
     (" 4 mins", None), (None, None)],
)
def test_runtime_minutes(spark, text, minutes):
    assert one_column(spark, [text]).select(runtime_minutes("v")).first()[0] == minutes


def test_id_format(spark):
    ids = ["ab12cd34", "AB12CD34", "ab12cd3400", "ab12cd34\n", " ab12cd3", "00000000", None]
    got = [r[0] for r in one_column(spark, ids).select(matches(F.col("v"), LOWER_ID_PATTERN)).collect()]
    assert got == [True, False, False, False, False, True, False]


def test_finite(spark):
    vals = [1.0, float("nan"), float("inf"), float("-inf"), None]
    got = [r[0] for r in one_column(spark, vals, "double").select(finite("v")).collect()]
    assert got == [True, False, False, False, False]


def test_timestamp_text(spark):
    df = spark.sql("SELECT timestamp_ntz'2021-03-14 02:30:00.123' AS v")
    assert df.select(timestamp_text("v")).first()[0] == "2021-03-14 02:30:00"


def test_apply_rows_runs_a_python_function_per_row(spark):
    from sparkprep.functions import apply_rows

    df = spark.createDataFrame([(" $9.99 ", 2), (None, 3)], "price string, n long")
    out = apply_rows(df, "label", lambda r: f"{r['n']}:{(r['price'] or '').strip()}", "string", ["price", "n"])
    assert [r.label for r in out.collect()] == ["2:$9.99", "3:"]

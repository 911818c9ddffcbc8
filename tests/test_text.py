"""Lenient text conversions: goals, dates, prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitchlake.functions import text
from pitchlake.functions.text import day_first_date, lenient_int, plain_price, year_from_date


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_lenient_int_converts_and_truncates(spark):
    values = ["31", "30.9", "-2.7", "3.", "2.0", "-1", "+5", "007"]
    assert _one_col(spark, values, lenient_int) == [31, 30, -2, 3, 2, -1, 5, 7]


def test_lenient_int_gives_null_for_junk(spark):
    values = ["x", "1e1", "99999999999", " 2", "2 ", "", None, "-", ".5", "thirty", "n/a"]
    assert _one_col(spark, values, lenient_int) == [None] * len(values)


def test_day_first_years_use_a_fixed_window(spark):
    values = ["19/08/00", "19/08/2000", "1/8/00", "29/02/00", "14/08/99", "01/01/49", "01/01/50"]
    assert _one_col(spark, values, year_from_date) == [2000, 2000, 2000, 2000, 1999, 2049, 1950]


def test_day_first_rejects_invalid_days_and_other_formats(spark):
    values = ["31/02/03", "12/13/08", "2009-03-14", "TBC", "postponed", "", None, "1/8/00 ", "01/01/199"]
    assert _one_col(spark, values, day_first_date) == [None] * len(values)


def test_day_first_gives_the_calendar_day(spark):
    assert _one_col(spark, ["6/9/08"], day_first_date) == [dt.date(2008, 9, 6)]


def test_plain_price_needs_a_decimal_above_one(spark):
    values = ["2.10", "1", "0.5", "1.0", "abc", "2,1", " 2.1", "3"]
    assert _one_col(spark, values, plain_price) == [2.1, None, None, None, None, None, None, 3.0]


def test_a_final_line_break_is_not_a_digit(spark):
    row = spark.createDataFrame([("3\n", "1/1/01\n", "2.5\n")], "a string, b string, c string").select(
        text.lenient_int("a"), text.digits_int("a"), text.day_first_date("b"), text.plain_price("c")
    ).first()
    assert tuple(row) == (None, None, None, None)

"""Versioned tables: overwrite, conditional update and expiry."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchlake.plans.versioned import VersionedTable, update_where

SCHEMA = "team string, y2000 string, y2001 string, div string"
ROWS = [("Arsenal", "2", "2", "E0"), ("arsenal", "5", "6", "E0"), ("Arsenal", "2", "2", "E0"), ("Leeds", None, "1", "E0")]


def test_update_scenario(spark, tmp_folder):
    table = VersionedTable(spark, tmp_folder)
    table.overwrite(spark.createDataFrame(ROWS, SCHEMA))
    before = table.read()
    table.update_where("team = 'Arsenal'", {"y2000": "'4'", "y2001": "'4'"})
    after = sorted(map(tuple, table.read().collect()), key=str)
    assert after == sorted(
        [("Arsenal", "4", "4", "E0"), ("arsenal", "5", "6", "E0"), ("Arsenal", "4", "4", "E0"), ("Leeds", None, "1", "E0")],
        key=str,
    )
    assert table.read().columns == ["team", "y2000", "y2001", "div"]
    # A reader that resolved the first version still sees it.
    assert sorted(map(tuple, before.collect()), key=str) == sorted(ROWS, key=str)


def test_assignments_see_the_old_row_and_null_condition_changes_nothing(spark):
    df = spark.createDataFrame([("a", "1", "2"), ("b", "3", "4"), (None, "5", "6")], "t string, x string, y string")
    out = update_where(df, "t <> 'b'", {"x": "y", "y": "x"}).collect()
    assert [tuple(r) for r in out] == [("a", "2", "1"), ("b", "3", "4"), (None, "5", "6")]


def test_unknown_column_is_rejected_before_writing(spark, tmp_folder):
    table = VersionedTable(spark, tmp_folder)
    table.overwrite(spark.createDataFrame(ROWS, SCHEMA))
    with pytest.raises(ValueError):
        table.update_where("true", {"nope": "'1'"})
    assert table.current_version() == 0


def test_expiry_lists_superseded_versions_and_keeps_current(spark, tmp_folder):
    table = VersionedTable(spark, tmp_folder)
    for i in range(3):
        table.overwrite(spark.createDataFrame([(str(i), "1", "1", "E0")], SCHEMA))
    later = dt.datetime.now() + dt.timedelta(hours=2)
    assert table.expire(1, now=later) == [0, 1] or sorted(table.expire(1, now=later)) == [0, 1]
    assert table.expire(1000, now=later) == []
    assert sorted(table.expire(1, now=later, delete=True)) == [0, 1]
    assert [r.team for r in table.read().collect()] == ["2"]


def test_failed_overwrite_keeps_the_previous_version(spark, tmp_folder):
    from pyspark.sql import functions as F

    table = VersionedTable(spark, tmp_folder)
    table.overwrite(spark.createDataFrame(ROWS, SCHEMA))
    # A write whose rows fail while Spark computes them.
    broken = spark.createDataFrame(ROWS, SCHEMA).withColumn("team", F.raise_error(F.lit("boom")).cast("string"))
    with pytest.raises(Exception):
        table.overwrite(broken)
    assert table.current_version() == 0
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(ROWS, key=str)

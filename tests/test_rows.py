"""User row functions compared with the same logic as plain column expressions."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchlake.functions.text import lenient_int
from pitchlake.operators import rows

SCHEMA = "home_team string, away_team string, match_date string, fthg string, ftag string"
DATA = [
    ("A", "B", "1/1/01", "2", "1"),
    ("A", "B", "1/1/01", "2", "1"),
    ("C", None, "2/1/01", "0", "0"),
    ("D", "E", "3/1/01", "x", "3"),
    ("F", "G", "4/1/01", "-1", "2.9"),
    (None, "H", None, None, None),
]


def test_map_rows_matches_column_expressions(spark):
    df = spark.createDataFrame(DATA, SCHEMA)
    got = [tuple(r) for r in rows.map_rows(df, rows.fixture_and_goal_difference, rows.FIXTURE_SCHEMA).collect()]
    want = df.select(
        F.concat_ws("", F.col("home_team"), F.lit(" v "), F.col("away_team")).alias("f"),
        (lenient_int("fthg") - lenient_int("ftag")).alias("d"),
        F.col("home_team").isNull() | F.col("away_team").isNull(),
    ).collect()
    assert got == [(None if r[2] else r[0], r[1]) for r in want]


def test_flat_map_rows_gives_one_row_per_goal(spark):
    df = spark.createDataFrame(DATA, SCHEMA)
    out = rows.flat_map_rows(df, rows.one_row_per_goal, rows.GOAL_ROW_SCHEMA).collect()
    sides = sorted((r.home_team, r.side) for r in out)
    assert sides == sorted([("A", "H")] * 4 + [("A", "A")] * 2 + [("D", "A")] * 3 + [("F", "A")] * 2)


def test_filter_rows_equals_plain_condition(spark):
    df = spark.createDataFrame(DATA, SCHEMA)
    got = rows.filter_rows(df, rows.high_scoring, ["fthg", "ftag"]).collect()
    want = df.where(lenient_int("fthg") + lenient_int("ftag") > 2).collect()
    assert got == want


def test_transform_chain_is_lazy_and_equals_stepwise(spark):
    df = spark.createDataFrame(DATA, SCHEMA)
    steps = [lambda d: d.select("home_team"), lambda d: d.withColumnRenamed("home_team", "club_name")]
    chained = rows.transform_chain(df, steps)
    assert chained.collect() == steps[1](steps[0](df)).collect()
    assert "club_name" in chained.columns

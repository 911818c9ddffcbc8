"""Goal totals, standings unpivot and the flagship join, on rows built here."""

from __future__ import annotations

from pitchlake.operators import goals

MATCH_SCHEMA = "home_team string, away_team string, fthg string, ftag string, match_year_date int"

# Edge cases: one-sided clubs, all-NULL goals, NULL years and teams, junk goals.
MATCHES = [
    ("A", "B", "2", "1", 2000),
    ("B", "A", "0", "3", 2000),
    ("A", "B", "1", "1", 2001),
    ("C", "D", None, "2", 2002),
    ("D", "C", "1", "4", 2002),
    ("A", "B", "5", "5", None),
    ("B", "A", "5", "5", None),
    (None, "A", "9", "1", 2000),
    ("B", None, "x", "9", 2000),
]


def test_team_total_goals_edge_cases(spark):
    df = spark.createDataFrame(MATCHES, MATCH_SCHEMA)
    got = {tuple(r) for r in goals.team_total_goals(df).collect()}
    assert got == {("A", 2000, 6), ("B", 2000, 1), ("C", 2002, None), ("D", 2002, 3)}


def test_home_away_sums_keep_one_sided_groups(spark):
    df = spark.createDataFrame(MATCHES, MATCH_SCHEMA)
    got = {tuple(r) for r in goals.home_away_goal_sums(df).collect()}
    assert ("A", 2001, "home", 1) in got and ("B", 2001, "away", 1) in got
    assert ("C", 2002, "home", None) in got
    assert all(r[0] is not None and r[1] is not None for r in got)


def test_unpivot_keeps_nulls_and_repeats(spark):
    cols = ", ".join(f"pos_{y} string" for y in range(2000, 2017))
    row = ("X",) + tuple(None if y % 2 else " 7" for y in range(2000, 2017))
    df = spark.createDataFrame([row, row], f"team string, {cols}")
    out = goals.unpivot_standings(df).collect()
    assert len(out) == 34
    assert sum(r.epl_standing is None for r in out) == 16
    assert {r.epl_standing for r in out} == {None, " 7"}


def test_team_statistics_drops_years_outside_standings_and_repeats_rows(spark):
    m = spark.createDataFrame(
        [("A", "B", "1", "2", 2000), ("B", "A", "3", "0", 2000), ("A", "B", "1", "0", 1999), ("B", "A", "1", "0", 1999)],
        MATCH_SCHEMA,
    )
    cols = ", ".join(f"pos_{y} string" for y in range(2000, 2017))
    a = ("A",) + ("1",) * 17
    s = spark.createDataFrame([a, a], f"team string, {cols}")
    out = sorted(tuple(r) for r in goals.team_statistics(m, s).collect())
    assert out == [("A", 2000, 1, "1"), ("A", 2000, 1, "1")]


def test_batch_tags(spark):
    df = spark.createDataFrame([("31",), ("30.5",), ("n/a",), (None,), ("",), ("45",)], "bbou string")
    got = [r.batch_id for r in goals.tag_batch_threshold(df, 1, 2).collect()]
    assert got == [1, 2, 2, 2, 2, 1]
    df = spark.createDataFrame([("",), (None,), ("DNQ",)], "pos_2006 string")
    assert [r.batch_id for r in goals.tag_batch_not_null(df, 7, 7).collect()] == [7, 7, 7]
    assert [r.batch_id for r in goals.tag_batch_not_null(df, 1, 2).collect()] == [1, 2, 1]

"""Sketch-based summaries checked against exact answers on the small tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from pitchlake.functions.text import lenient_int
from pitchlake.operators import sketches
from pitchlake.sources.files import read_table


def test_distinct_teams_within_bounds(spark, small):
    m = read_table(spark, small, "match_results")
    exact = {
        r.div: r.n
        for r in m.select("div", F.explode(F.array("home_team", "away_team")).alias("t"))
        .groupBy("div").agg(F.count_distinct("t").alias("n")).collect()
    }
    for r in sketches.approx_distinct_teams(m).collect():
        assert abs(r.approx_teams - exact[r.div]) <= max(1, 0.05 * exact[r.div])


def test_goal_quantiles_within_rank_error(spark, small):
    m = read_table(spark, small, "match_results")
    vals = {}
    for r in m.select("div", (lenient_int("fthg") + lenient_int("ftag")).alias("g")).where("g IS NOT NULL").collect():
        vals.setdefault(r.div, []).append(r.g)
    for r in sketches.approx_goal_quantiles(m).collect():
        v = vals[r.div]
        assert r.rows == len(v)
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert sum(x <= q for x in v) >= (p - 0.01) * len(v)
            assert sum(x >= q for x in v) >= (1 - p - 0.01) * len(v)


def test_frequent_home_teams_thresholds(spark, small):
    m = read_table(spark, small, "match_results")
    n = m.count()
    counts = Counter(r.home_team for r in m.select("home_team").collect() if r.home_team is not None)
    got = {r.home_team: r.estimated_rows for r in sketches.approx_frequent_home_teams(m).collect()}
    assert {t for t, c in counts.items() if c > 0.01 * n} <= set(got)
    assert all(counts[t] > 0.009 * n for t in got)
    assert all(abs(got[t] - counts[t]) <= 0.001 * n for t in got)
    assert "Port Aurelian FC" in got


def test_sample_is_reproducible_and_near_the_fraction(spark, data_dir):
    m = read_table(spark, f"{data_dir}/sf0.01", "match_results")
    a = sketches.stratified_sample(m, 0.01, 11)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, sketches.stratified_sample(m, 0.01, 11).collect()), key=str)
    other = sorted(map(tuple, sketches.stratified_sample(m, 0.01, 12).collect()), key=str)
    assert other != sorted(map(tuple, a.collect()), key=str)
    per_div = Counter(r.div for r in m.select("div").collect())
    kept = Counter(r.div for r in a.select("div").collect())
    for div, n in per_div.items():
        assert abs(kept[div] - n * 0.01) <= max(3, 4 * (n * 0.01) ** 0.5)


def test_sample_does_not_depend_on_how_files_are_split(spark, data_dir):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    kept = []
    for size in (before, "200k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        matches = read_table(spark, f"{data_dir}/sf0.01", "match_results")
        kept.append(sorted(map(tuple, sketches.stratified_sample(matches, 0.01, 11).collect()), key=str))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert kept[0] == kept[1]


def test_quantiles_of_goals_beyond_32_bits(spark):
    rows = [("E0", "2147483647", "1"), ("E0", "1", "0"), ("E0", "1", "0")]
    got = sketches.approx_goal_quantiles(spark.createDataFrame(rows, "div string, fthg string, ftag string")).first()
    assert (got.rows, got.q50, got.q99) == (3, 1, None)

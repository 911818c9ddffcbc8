"""Validation, dedupe and audits of the raw feed, on rows built here."""

from __future__ import annotations

import datetime as dt
import re

from pitchlake.operators import feed, league
from pitchlake.sources.files import read_table

COLS = ["div", "match_date", "home_team", "away_team", "fthg", "ftag", "source_file", "received_at"]
SCHEMA = ", ".join(f"{c} string" for c in COLS[:-1]) + ", received_at timestamp_ntz"
T0 = dt.datetime(2001, 1, 1, 10, 0)
T1 = dt.datetime(2001, 1, 2, 10, 0)

ROWS = [
    ("E0", "19/08/00", "A", "B", "1", "0", "f1.csv", T0),
    ("E0", "19/08/00", "A", "B", "1", "0", "f1.csv", T0),          # exact repeat
    ("E0", "19/08/00", "A", "B", "2", "0", "f1_resend.csv", T1),   # later resend wins
    ("E0", "31/02/01", " ", "b", "x", "1", "f1.csv", T0),          # every check fails
    ("E0", "20/08/00", "Leeds", " leeds ", "1", "1", "f2.csv", T0),
    (None, "21/08/00", "C", "D", "1", "1", "f2.csv", T0),
    ("E0", "22/08/00", "C", "D", "99999999999", "1", "f2.csv", T0),
]


def test_validation_reasons_and_types(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = feed.validate_match_rows(df).collect()
    assert len(out) == len(ROWS)
    assert out[0].valid and out[0].reasons is None and out[0].match_date == dt.date(2000, 8, 19)
    assert out[3].reasons == "bad_date,bad_goals,missing_team" and not out[3].valid
    assert out[4].reasons == "same_team"
    assert out[5].valid
    assert out[6].reasons == "bad_goals" and out[6].home_goals is None


def test_dedupe_keeps_latest_delivery(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = {(r.div, r.match_date, r.home_team, r.away_team): r for r in feed.dedupe_match_feed(df).collect()}
    assert out[("E0", "19/08/00", "A", "B")].fthg == "2"
    assert len(out) == 4  # the row without a league is dropped


def test_dedupe_breaks_ties_by_file_then_row(spark):
    rows = [
        ("E0", "1/1/01", "A", "B", "1", "0", "a.csv", T0),
        ("E0", "1/1/01", "A", "B", "3", "0", "b.csv", T0),
        ("E0", "1/1/01", "A", "B", "2", "0", "b.csv", T0),
        ("E0", "1/1/01", "A", "B", None, "0", "b.csv", T0),
    ]
    out = feed.dedupe_match_feed(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.source_file, r.fthg) for r in out] == [("b.csv", "3")]


def test_clean_fixtures_and_file_audit(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    clean = feed.clean_fixtures(df).collect()
    assert {(r.home_team, r.home_goals) for r in clean} == {("A", 2)}
    audit = {r.source_file: r for r in feed.ingest_file_audit(df).collect()}
    assert (audit["f1.csv"].rows, audit["f1.csv"].invalid_rows, audit["f1.csv"].repeated_rows) == (3, 1, 1)
    assert (audit["f2.csv"].rows, audit["f2.csv"].invalid_rows) == (3, 2)
    assert audit["f2.csv"].first_match_date == dt.date(2000, 8, 21)


def test_clean_fixtures_read_no_more_than_they_need(spark, small):
    matches = read_table(spark, small, "match_results")
    table = league.league_table_by_season(feed.clean_fixtures(matches))
    plan = table._jdf.queryExecution().executedPlan().toString()
    columns = re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    assert columns.count("#") == 8
    assert re.search(r"PushedFilters: \[.*Not\(EqualTo\(d", plan)


def test_clean_fixtures_break_ties_like_whole_rows(spark, small):
    matches = read_table(spark, small, "match_results")
    extra = ["bbav_under_2_5"]
    checked = feed.with_checks(matches).where("valid and div is not null")
    whole = feed.latest_per_key(checked, feed.FIXTURE_KEY, ["received_at", "source_file"], matches.columns)
    key = ["div", "home_team", "away_team", *extra]
    narrow = feed.clean_fixtures(matches, extra).select(*key)
    assert sorted(map(str, narrow.collect())) == sorted(map(str, whole.select(*key).collect()))

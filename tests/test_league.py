"""League analyses on small made-up seasons, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchlake.functions.names import STANDINGS_YEARS
from pitchlake.operators import feed, league, standings

FIXTURES = "div string, season int, match_date date, home_team string, away_team string, home_goals int, away_goals int"
PRICES = ", b365h string, b365d string, b365a string, bbavh string, bbavd string, bbava string"
GOAL_PRICES = ", bbav_over_2_5 string, bbav_under_2_5 string"
STANDINGS = "team string, " + ", ".join(f"pos_{y} string" for y in STANDINGS_YEARS) + ", div string"


def day(n, month=8):
    return dt.date(2001, month, n)


# Ants win twice; Bees and Cats each win and lose by the same scores; Dogs lose every match.
SEASON = [
    ("E0", 2001, day(1), "Ants", "Bees", 2, 0),
    ("E0", 2001, day(1), "Cats", "Dogs", 3, 1),
    ("E0", 2001, day(8), "Bees", "Dogs", 3, 1),
    ("E0", 2001, day(8), "Ants", "Cats", 2, 0),
    ("INT0", 2001, day(9), "Ants", "Dogs", 1, 1),
]


@pytest.fixture(scope="module")
def season(spark):
    return spark.createDataFrame(SEASON, FIXTURES)


def rows(df, *columns):
    return {tuple(r[c] for c in columns) for r in df.collect()}


def test_league_table_shares_places(season):
    table = league.league_table_by_season(season)
    got = rows(table, "team", "played", "won", "drawn", "lost", "goals_for", "goals_against", "points", "position")
    assert got == {
        ("Ants", 2, 2, 0, 0, 4, 0, 6, 1),
        ("Bees", 2, 1, 0, 1, 3, 3, 3, 2),
        ("Cats", 2, 1, 0, 1, 3, 3, 3, 2),
        ("Dogs", 2, 0, 0, 2, 2, 6, 0, 4),
    }
    assert {r.div for r in table.collect()} == {"E0"}


def test_head_to_head(season):
    got = rows(league.head_to_head_record(season), "club_a", "club_b", "meetings", "a_wins", "b_wins", "draws", "a_goals", "b_goals")
    assert ("Ants", "Dogs", 1, 0, 0, 1, 1, 1) in got and ("Cats", "Dogs", 1, 1, 0, 0, 3, 1) in got and len(got) == 5


def test_home_advantage(season):
    got = rows(league.home_advantage_by_division(season), "div", "matches", "home_win_share", "draw_share", "away_win_share", "mean_home_goals")
    assert got == {("E0", 4, 1.0, 0.0, 0.0, 2.5), ("INT0", 1, 0.0, 1.0, 0.0, 1.0)}


def test_scorelines(season):
    got = rows(league.scoreline_distribution(season), "div", "home_goals", "away_goals", "matches", "share")
    assert got == {("E0", 2, 0, 2, 0.5), ("E0", 3, 1, 2, 0.5), ("INT0", 1, 1, 1, 1.0)}


def test_goals_rollup(season):
    got = rows(league.goals_rollup_by_division_year(season), "div", "year", "matches", "goals")
    assert got == {("E0", 2001, 4, 12), ("INT0", 2001, 1, 2), ("E0", None, 4, 12), ("INT0", None, 1, 2), (None, None, 5, 14)}


def test_goals_beyond_32_bits(spark):
    fixtures = spark.createDataFrame([("E0", 2001, day(1), "Ants", "Bees", 2**31 - 1, 1, "2.0", "2.0")], FIXTURES + GOAL_PRICES)
    assert league.goals_rollup_by_division_year(fixtures).first().goals == 2**31
    assert league.over_under_rate(fixtures).first().over_share == 1.0


def test_over_under_rate(spark):
    fixtures = [(*SEASON[0], "2.0", "2.0"), (*SEASON[1], "1.5", "3.0"), (*SEASON[2], None, "3.0")]
    got = league.over_under_rate(spark.createDataFrame(fixtures, FIXTURES + GOAL_PRICES)).first()
    # Fair chances: 1/2 at equal prices; (1/1.5) / (1/1.5 + 1/3) = 2/3.
    assert (got.matches, got.over_share, got.priced_matches) == (3, pytest.approx(2 / 3), 2)
    assert got.implied_over == pytest.approx((1 / 2 + 2 / 3) / 2)


def test_prices(spark):
    fair, padded = ("3.0", "3.0", "3.0"), ("2.0", "4.0", "4.0")
    fixtures = spark.createDataFrame([(*SEASON[0], *padded, *fair), (*SEASON[4], "1", "4.0", "4.0", *padded)], FIXTURES + PRICES)
    got = rows(league.odds_implied_calibration(fixtures), "bucket", "matches", "home_win_share")
    assert got == {(3, 1, 1.0), (5, 1, 0.0)}
    for _, prefix in league.BOOKMAKERS[1:]:
        fixtures = fixtures.selectExpr("*", *[f"cast(null as string) {prefix}{x}" for x in "hda"])
    margin = league.bookmaker_margin_by_season(fixtures).collect()
    # A price of 1 is none; the other match adds up to 1/2 + 1/4 + 1/4.
    assert [(r.bookmaker, r.season, r.priced_matches, r.mean_overround) for r in margin] == [("B365", 2001, 1, 0.0)]


def test_referees(spark):
    cards = ", referee string, home_yellows string, away_yellows string, home_reds string, away_reds string"
    fixtures = [
        (*SEASON[0], " A Smith ", "1", "2", "0", "0"),
        (*SEASON[1], "a smith", "3", "0", "1", "x"),
        (*SEASON[2], "  ", "1", "1", "0", "0"),
        (*SEASON[3], "z" * 101, "1", "1", "0", "0"),
    ]
    got = league.referee_discipline(spark.createDataFrame(fixtures, FIXTURES + cards)).collect()
    assert [(r.referee, r.matches, r.mean_yellow, r.mean_red) for r in got] == [("a smith", 2, 3.0, 0.0)]


def test_form_with_two_matches_on_one_day(spark):
    # Ants: win, then a draw and a loss on one day (league A1 comes before A2), then a win.
    fixtures = [
        ("A1", 2001, day(1), "Ants", "Bees", 1, 0),
        ("A2", 2001, day(2), "Ants", "Cats", 0, 1),
        ("A1", 2001, day(2), "Dogs", "Ants", 2, 2),
        ("A1", 2001, day(3), "Ants", "Dogs", 4, 0),
    ]
    form = league.team_form_rolling(spark.createDataFrame(fixtures, FIXTURES)).filter("team = 'Ants'")
    got = rows(form, "match_date", "div", "points", "form_points", "form_matches")
    assert got == {(day(1), "A1", 3, 0, 0), (day(2), "A1", 1, 3, 1), (day(2), "A2", 0, 4, 2), (day(3), "A1", 3, 4, 3)}
    two = league.team_form_rolling(spark.createDataFrame(fixtures, FIXTURES), span=2).filter("team = 'Ants'")
    assert (day(3), 1, 2) in rows(two, "match_date", "form_points", "form_matches")


def test_unbeaten_runs(season):
    got = rows(league.longest_unbeaten_run(season), "team", "longest_unbeaten", "run_start", "run_end")
    assert got == {
        ("Ants", 3, day(1), day(9)),
        ("Bees", 1, day(8), day(8)),
        ("Cats", 1, day(1), day(1)),
        ("Dogs", 1, day(9), day(9)),
    }


def test_a_club_that_lost_every_match_has_no_run(spark):
    lost = spark.createDataFrame(SEASON[:2], FIXTURES)
    got = rows(league.longest_unbeaten_run(lost), "team", "longest_unbeaten", "run_start", "run_end")
    assert ("Dogs", 0, None, None) in got and ("Bees", 0, None, None) in got


def test_top_scorers_keep_ties(spark):
    totals = [("Ants", 2001, 9), ("Bees", 2001, 7), ("Cats", 2001, 7), ("Dogs", 2001, 7), ("Eels", 2001, 1), ("Foxes", 2001, None)]
    frame = spark.createDataFrame(totals, "team string, match_year_date int, total_goals bigint")
    got = rows(league.top_scoring_teams_per_year(frame), "team", "rank")
    assert got == {("Ants", 1), ("Bees", 2), ("Cats", 2), ("Dogs", 2)}
    assert rows(league.top_scoring_teams_per_year(frame, top=1), "team") == {("Ants",)}


def published(spark, *clubs):
    return spark.createDataFrame([(team, *[cells.get(y) for y in STANDINGS_YEARS], "E0") for team, cells in clubs], STANDINGS)


def test_standings_reports(spark, season):
    table = published(spark, ("Ants", {2001: "2", 2002: "1", 2004: "5"}), ("Bees", {2001: "2", 2003: "x"}), ("Zebras", {2001: "4"}))
    assert rows(standings.standings_year_over_year(table), "team", "year", "change") == {("Ants", 2002, 1)}
    ties = standings.standings_position_ties(table).collect()
    assert [(r.year, r.position, r.clubs, list(r.teams)) for r in ties] == [(2001, 2, 2, ["Ants", "Bees"])]
    assert rows(standings.standings_gaps(table), "team", "year", "gap_length") == {("Ants", 2003, 1), ("Bees", 2002, 1)}
    computed = league.league_table_by_season(season)
    against = standings.computed_vs_published_position(computed, table)
    assert rows(against, "team", "computed_position", "published_position", "difference") == {("Ants", 1, 2, -1), ("Bees", 2, 2, 0)}
    size = standings.league_size_check(computed, table).filter("season = 2001").first()
    assert (size.computed_clubs, size.published_clubs, size.difference) == (4, 3, 1)


def test_late_lines_and_changed_scores(spark):
    columns = "div string, match_date string, home_team string, away_team string, fthg string, ftag string, source_file string, received_at timestamp_ntz"
    lines = [
        ("E0", "1/8/01", "Ants", "Bees", "1", "0", "a.csv", dt.datetime(2001, 8, 2)),
        ("E0", "1/8/01", "Ants", "Bees", "2", "0", "a_resend.csv", dt.datetime(2001, 8, 21)),
        ("E0", "2/8/01", "Cats", "Dogs", "1", "1", "a.csv", dt.datetime(2001, 8, 9)),
        ("E0", "2/8/01", "Cats", "Dogs", "1", "1", "b.csv", dt.datetime(2001, 8, 10)),
    ]
    frame = spark.createDataFrame(lines, columns)
    late = feed.late_arrivals_report(frame).first()
    assert (late.season, late.rows, late.late_rows, late.max_lateness_days) == (2001, 4, 2, 20)
    changed = feed.resend_score_changes(frame).collect()
    assert [(r.home_team, r.deliveries, r.first_fthg, r.latest_fthg) for r in changed] == [("Ants", 2, "1", "2")]

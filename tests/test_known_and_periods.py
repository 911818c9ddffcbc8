"""Places as known on a match day, tables before each match and clubs in a period, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from pitchlake.functions.names import STANDINGS_YEARS
from pitchlake.operators.league import table_before_each_match
from pitchlake.operators.periods import clubs_in_periods, extend_summaries
from pitchlake.operators.standings import standings_known_at_match
from pitchlake.plans.versioned import VersionedTable

FIXTURE = "div string, season int, match_date date, home_team string, away_team string, home_goals int, away_goals int"
DAY = dt.date(2010, 7, 1)


def made_up_fixtures(draw, clubs, number):
    rows = []
    for _ in range(number):
        day = DAY + dt.timedelta(days=draw.randint(0, 700))
        home, away = draw.sample(clubs, 2)
        rows.append(("E1", day.year - (day.month < 7), day, home, away, draw.randint(0, 3), draw.randint(0, 3)))
    return rows


def test_places_are_those_known_when_the_day_began(spark):
    draw = random.Random(6)
    games = made_up_fixtures(draw, ["A", "B", "C", "unknown"], 80)
    cells = {"A": ["5"] * 17, "B": [None] * 17, "C": ["x"] * 17}
    standings = [(team, *places, "E1") for team, places in cells.items()] + [("C", *["y"] * 17, "E1")]
    corrections = []
    for i in range(600):  # nearly all to one club
        team = draw.choice(["A"] * 20 + ["B", "C", "other"])
        issued = dt.datetime(2010, 7, 1) + dt.timedelta(days=draw.randint(0, 700), hours=draw.choice([0, 0, 13]))
        corrections.append((i // 2 * 2, team, draw.choice([2009, 2010, 2011]), draw.choice(["1", "20", None, "21"]), issued, ""))
    seen = {}
    corrections = [seen.setdefault(row[0], row) for row in corrections]  # rows that repeat an id are copies
    got = standings_known_at_match(
        spark.createDataFrame(games, FIXTURE),
        spark.createDataFrame(standings, "team string, " + ", ".join(f"pos_{y} string" for y in STANDINGS_YEARS) + ", div string"),
        spark.createDataFrame(
            corrections,
            "correction_id long, team string, year int, new_position string, issued_at timestamp_ntz, reason string",
        ),
    )

    def place(team, year, day):
        known = [
            (issued, i, new)
            for i, club, y, new, issued, _ in corrections
            if (club, y) == (team, year) and team in cells and new != "21" and issued < dt.datetime.combine(day, dt.time())
        ]
        if known:
            return max(known, key=lambda row: row[:2])[2]
        return {"A": "5"}.get(team)

    want = [(*g[:5], place(g[3], g[1] - 1, g[2]), place(g[4], g[1] - 1, g[2])) for g in games]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_table_before_each_match_equals_a_plain_count(spark):
    games = made_up_fixtures(random.Random(7), list("ABCDEF"), 90)

    def before(game):
        table = {}
        for div, season, day, home, away, x, y in games:
            if season == game[1] and day < game[2]:
                for team, own, other in ((home, x, y), (away, y, x)):
                    row = table.setdefault(team, [0, 0, 0, 0])
                    row[0] += 1
                    row[1] += 3 * (own > other) + (own == other)
                    row[2] += own - other
                    row[3] += own
        for team in game[3:5]:
            if team in table:
                yield from (*table[team][:2], 1 + sum(row[1:] > table[team][1:] for row in table.values()))
            else:
                yield from (0, 0, None)

    got = table_before_each_match(spark.createDataFrame(games, FIXTURE)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((*g[:5], *before(g))) for g in games)


def test_clubs_in_any_period(spark, tmp_folder):
    draw = random.Random(8)
    lines = []
    for _ in range(3000):
        day = dt.date(2003, 11, 20) + dt.timedelta(days=draw.randint(0, 900))
        home, away = draw.sample(range(700), 2)
        lines.append((day.strftime("%d/%m/%Y"), f"club {home}", f"club {away}", "1", "0"))
    lines += [("31/02/2004", "no", "day", "1", "0"), ("01/02/2004", "no", "goals", "x", "0")]
    schema = "match_date string, home_team string, away_team string, fthg string, ftag string"
    summaries = VersionedTable(spark, f"{tmp_folder}/summaries")
    for load in (lines[:1000], lines[500:2000], lines[2000:]):  # some lines twice
        extend_summaries(summaries, spark.createDataFrame(load, schema))
    assert summaries.read().groupBy("day").count().where("count > 1").isEmpty()
    first = dt.date(2003, 12, 31)
    periods = [(first + dt.timedelta(days=draw.randint(0, 800)), draw.choice([0, 1, 30, 31, 365, 366, 700])) for _ in range(60)]
    periods = [(a, a + dt.timedelta(days=n)) for a, n in periods]
    periods += [(dt.date(2004, 1, 1), dt.date(2004, 12, 31)), (dt.date(1990, 1, 1), dt.date(1990, 2, 1)), (first, dt.date(2003, 1, 1))]
    got = {(r.first_day, r.last_day): r.approx_clubs for r in clubs_in_periods(
        summaries.read(), spark.createDataFrame(periods, "first_day date, last_day date")).collect()}
    assert set(got) == set(periods)
    played = [(dt.datetime.strptime(d, "%d/%m/%Y").date(), h, a) for d, h, a, *_ in lines[:3000]]
    for (a, b), found in got.items():
        exact = len({club for day, *clubs in played if a <= day <= b for club in clubs})
        assert abs(found - exact) <= max(1, 0.05 * exact)

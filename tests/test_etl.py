"""The three ETL stages on made-up landing files."""

from __future__ import annotations

import os

import pytest

from pitchlake.functions.names import STANDINGS_YEARS
from pitchlake.plans import etl

MATCHES = """BbAv>2.5,Date,HomeTeam,AwayTeam,FTHG,FTAG,BbOU
1.9,19/08/00,Arsenal,Leeds,2,1,35
2.0,26/08/00,Leeds,Arsenal,0,3,
"""
HEADERS = etl.FeedColumns("Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "BbOU", "Team", "{year}")


def write(path, text):
    path = path.removeprefix("file:")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)


def run(spark, root, columns):
    years = ",".join(map(str, STANDINGS_YEARS))
    write(f"{root}/matches/a.csv", MATCHES)
    write(f"{root}/standings/a.csv", f"Team,{years}\nArsenal,{'2,' * 16}2\nLeeds,4{',' * 16}\n")
    etl.ingest_matches(spark, f"{root}/matches/*.csv", f"{root}/m1", 1, 2, columns)
    etl.ingest_standings(spark, f"{root}/standings/*.csv", f"{root}/s1", 1, 2, columns)
    etl.distribute_matches(spark, f"{root}/m1", f"{root}/m2", columns)
    etl.distribute_standings(spark, f"{root}/s1", f"{root}/s2")
    return etl.statistics(spark, f"{root}/m2", f"{root}/s2", f"{root}/out", columns=columns)


def test_headers_of_the_original_feeds(spark, tmp_folder):
    got = {tuple(r) for r in run(spark, tmp_folder, HEADERS).collect()}
    assert got == {("Arsenal", 2000, 5, "2"), ("Leeds", 2000, 1, "4")}
    raw = etl.read_raw_matches(spark, f"{tmp_folder}/m2")
    assert {"BbAvGreaterThan2Point5", "HomeTeam", "BbOU"} <= set(raw.columns)
    assert {r.batch_id for r in etl.read_ingested(spark, f"{tmp_folder}/m1").collect()} == {1, 2}


def test_a_missing_column_is_an_error(spark, tmp_folder):
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        run(spark, tmp_folder, etl.DEFAULT_COLUMNS)


def test_command_line_takes_the_column_names():
    args = ["distribute", "--matches-in", "a", "--standings-in", "b", "--matches-out", "c", "--standings-out", "d"]
    parsed = etl._parser().parse_args([*args, "--match-date-column", "Date"])
    assert parsed.match_date_column == "Date" and parsed.team_column == "team"

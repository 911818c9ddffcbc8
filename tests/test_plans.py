"""Physical plans: one scan of the feed, pruned columns and years, no Python where none is needed."""

from __future__ import annotations

import re

from pitchlake.operators import feed, goals, league
from pitchlake.plans import etl
from pitchlake.sources import files

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, name: str) -> int:
    return len(re.findall(rf"FileScan \w+ .*{name}", plan))


def test_flagship_reads_matches_once_and_prunes(spark, small):
    m = goals.with_match_year(files.read_table(spark, small, "match_results"))
    s = files.read_table(spark, small, "league_standings")
    plan = _plan(goals.team_statistics(m, s))
    assert _scans(plan, "match_results") == 1
    assert not any(n in plan for n in PYTHON_NODES)
    scan = next(line for line in plan.splitlines() if "match_results" in line and "FileScan" in line)
    read = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert set(f.split(":")[0] for f in read.split(",")) == {"match_date", "home_team", "away_team", "fthg", "ftag"}


def test_raw_zone_year_directories_are_pruned(spark, small, tmp_folder):
    m = goals.with_match_year(files.read_table(spark, small, "match_results"))
    files.write_avro(m, tmp_folder, [goals.YEAR])
    s = files.read_table(spark, small, "league_standings")
    raw = etl.read_raw_matches(spark, tmp_folder)
    plan = _plan(goals.team_statistics(raw, s))
    filters = re.search(r"PartitionFilters: \[([^\]]*)", plan).group(1)
    assert "match_year_date" in filters and ">= 2000" in filters and "<= 2016" in filters


def test_league_analyses_stay_in_the_jvm(spark, small):
    fx = feed.clean_fixtures(files.read_table(spark, small, "match_results"))
    for df in (league.league_table_by_season(fx), league.team_form_rolling(fx), league.longest_unbeaten_run(fx),
               league.head_to_head_record(fx), feed.ingest_file_audit(files.read_table(spark, small, "match_results"))):
        plan = _plan(df)
        assert not any(n in plan for n in PYTHON_NODES)
        # Jobs over ordered appearances read them from their checkpoint instead.
        assert _scans(plan, "match_results") <= 1

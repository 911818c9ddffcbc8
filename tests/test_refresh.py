"""Statistics kept up to date file by file, withdrawn files and merged files, each also after a stop."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitchlake.operators.goals import YEAR, team_statistics, with_match_year
from pitchlake.plans import  refresh
from pitchlake.plans.refresh import StatisticsStore
from pitchlake.sources.files import read_table


class Stop(Exception):
    """Stands for a job that is killed at this point."""


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def statistics_of(matches, standings):
    return rows_of(team_statistics(with_match_year(matches), standings))


def land(df, folder):
    """``df`` as one more CSV file of the landing folder."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    text.coalesce(1).write.mode("append").option("header", True).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(folder)


def files_by_year(raw):
    """Names of the data files in each year of a partitioned folder."""
    listed = raw.spark.read.format("binaryFile").load(raw.path).select(F.col(YEAR).cast("int"), "path").collect()
    found = {}
    for year, path in listed:
        found.setdefault(year, set()).add(path)
    return found


@pytest.fixture()
def tables(spark, small):
    return read_table(spark, small, "match_results"), read_table(spark, small, "league_standings")


def test_refreshes_equal_counting_everything_at_once(spark, tables, tmp_folder, monkeypatch):
    matches, standings = tables
    monkeypatch.setattr(refresh, "MERGE_AFTER", 2)
    store = StatisticsStore(spark, f"{tmp_folder}/store", standings)
    landing = f"{tmp_folder}/landing"
    part = F.pmod(F.xxhash64("received_at"), F.lit(4))
    for number in range(4):
        land(matches.where(part == number), landing)
        assert len(store.refresh(landing)) == 1
        assert store.refresh(landing) == []  # offered again
        assert rows_of(store.read()) == statistics_of(matches.where(part <= number), standings)
    assert len(store._live()) <= 3

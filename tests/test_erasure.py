"""Erasing a referee from all versions of a table. Names and lines are made up for the test."""

from __future__ import annotations

import pytest

from pitchlake.plans.erasure import erase_referee
from pitchlake.plans.versioned import VersionedTable

ROWS = [(1, "Ann Other"), (1, "Ann Other"), (2, " ann OTHER "), (3, "Ann Others"), (4, None), (5, " "), (6, "Bo")]


def test_no_file_of_the_table_shows_the_name(spark, tmp_folder):
    table = VersionedTable(spark, tmp_folder)
    rows = spark.createDataFrame(ROWS, "line int, referee string")
    table.overwrite(rows.where("line < 3"))
    table.overwrite(rows)
    assert erase_referee(table, "Ann Other") == []
    want = sorted((n, None if n < 3 else name) for n, name in ROWS if n != 4)
    assert sorted(tuple(r) for r in table.read().where("line <> 4").collect()) == want
    left = spark.read.option("recursiveFileLookup", "true").schema("referee string").parquet(tmp_folder)
    assert {r[0] for r in left.distinct().collect()} == {None, "Ann Others", " ", "Bo"}

    version = table.current_version()
    assert erase_referee(table, "Nobody") == [] and table.current_version() == version
    with pytest.raises(ValueError):
        erase_referee(table, " ")


def test_versions_of_earlier_runs_are_named_and_kept(spark, tmp_folder):
    VersionedTable(spark, tmp_folder).overwrite(spark.createDataFrame(ROWS, "line int, referee string"))
    later = VersionedTable(spark, tmp_folder)
    left = erase_referee(later, "bo")
    assert [path.rsplit("/", 1)[1] for path in left] == ["v=0"]
    assert later.read(0).count() == len(ROWS) and later.read().where("referee = 'Bo'").isEmpty()

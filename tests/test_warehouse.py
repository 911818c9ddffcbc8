"""The results warehouse: ids that stay, loads in any order, repeated and stopped loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pitchlake.plans import queries as q
from pitchlake.plans import reference_sql as sql
from pitchlake.plans import warehouse as w
from pitchlake.streaming.feeds import FEED_COLUMNS

from .oracle import assert_same

IDS = ("match_id", "league_id", "home_club_id", "away_club_id")
LINE = "div string, match_date string, home_team string, away_team string, fthg string, ftag string, source_file string, received_at timestamp_ntz"


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_equal_the_reference_sql(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    got = q.load_results_warehouse(spark, folder).cache()
    assert_same(got.drop(*IDS), folder, sql.WAREHOUSE_MATCHES)
    assert got.select("match_id").distinct().count() == got.count() > 0
    for number, name in (("league_id", "div"), ("home_club_id", "home_team")):
        pairs = got.select(number, name).distinct()
        assert pairs.count() == pairs.select(number).distinct().count() == pairs.select(name).distinct().count()
    got.unpersist()


def lines(spark, *rows):
    """Feed lines made up for the test: league, day, clubs, goals, file and day of arrival."""
    return spark.createDataFrame([(*row[:-1], dt.datetime(2020, 1, row[-1])) for row in rows], LINE)


def stored(warehouse):
    return {(r["div"], str(r["match_date"]), r["home_team"], r["away_team"]): r for r in warehouse.matches().collect()}


def test_later_loads_keep_ids_and_resends_update(spark, tmp_folder):
    warehouse = w.ResultsWarehouse(spark, tmp_folder)
    first = lines(
        spark,
        ("E1", "14/08/99", "A", "B", "1", "0", "f1", 5),
        ("E1", "14/08/99", "A", "B", "1", "0", "f1", 5),
        ("E1", "20/08/2001", "B", "A", "2", "2", "f1", 5),
        (None, "20/08/2001", "B", "A", "2", "2", "f1", 5),
        ("E1", "soon", "B", "A", "2", "2", "f1", 5),
    )
    warehouse.load(first)
    before = stored(warehouse)
    assert len(before) == 2
    later = lines(
        spark,
        ("E1", "14/8/1999", "A", "B", "3", "0", "f2", 6),  # a resend that writes the day otherwise
        ("E1", "20/08/2001", "B", "A", "9", "9", "f0", 4),  # an older delivery that comes late
        ("E2", "14/08/99", "A", "C", "0", "0", "f2", 6),
    )
    for _ in range(2):
        warehouse.load(later)
    warehouse.load(first)
    after = stored(warehouse)
    assert len(after) == 3
    for key, row in before.items():
        assert [row[i] for i in IDS] == [after[key][i] for i in IDS]
    assert after["E1", "1999-08-14", "A", "B"]["home_goals"] == 3
    assert after["E1", "2001-08-20", "B", "A"]["home_goals"] == 2
    assert len({r["match_id"] for r in after.values()}) == 3
    warehouse.load(first.limit(0))
    assert stored(warehouse) == after


def test_a_stopped_load_is_finished_by_the_next(spark, tmp_folder, monkeypatch):
    warehouse = w.ResultsWarehouse(spark, tmp_folder)
    rows = lines(spark, *[("E1", f"0{d}/08/{y}", "A", "B", "1", "0", "f", 5) for d in (1, 2) for y in (2001, 2002)])
    warehouse.load(rows.where(F.col("match_date").endswith("2001")))
    before = stored(warehouse)

    def stop(*args):
        raise RuntimeError("stopped")

    for step in ("replace_partitions", "is_any"):
        with monkeypatch.context() as patch:
            patch.setattr(w, step, stop)
            with pytest.raises(RuntimeError):
                warehouse.load(rows)
        again = w.ResultsWarehouse(spark, tmp_folder)
        again.load(rows)
        after = stored(again)
        assert len(after) == 4 and len({r["match_id"] for r in after.values()}) == 4
        assert all(after[key] == row for key, row in before.items())


def test_feed_has_the_columns_that_decide_between_deliveries():
    assert {field.split()[0] for field in w.DELIVERY.split(", ")} - {"home_goals", "away_goals"} <= set(FEED_COLUMNS)

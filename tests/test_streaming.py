"""Streaming jobs on rows built here: restarts, first arrivals, order-free corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitchlake.operators import goals
from pitchlake.streaming import feeds
from pitchlake.streaming.deliveries import delivery_bursts_stream
from pitchlake.streaming.upserts import BatchLog

FEED_SCHEMA = ", ".join(f"{c} string" for c in feeds.FEED_COLUMNS[:-1]) + ", received_at timestamp_ntz"
DRAIN = {"availableNow": True}


def _row(div, date, home, away, hg, ag, source, received):
    values = dict.fromkeys(feeds.FEED_COLUMNS)
    values.update(div=div, match_date=date, home_team=home, away_team=away, fthg=hg, ftag=ag,
                  source_file=source, received_at=received)
    return tuple(values[c] for c in feeds.FEED_COLUMNS)


T = dt.datetime(2001, 1, 1)
WEEK = dt.timedelta(days=7)
BATCHES = [
    [_row("E0", "1/1/01", "A", "B", "2", "1", "f1", T), _row("E0", "2/1/01", "B", "A", "0", "3", "f1", T)],
    [_row("E0", "1/1/01", "A", "B", "2", "1", "f1", T), _row("E0", "3/1/01", "C", "A", "1", "1", "f2", T + dt.timedelta(hours=2))],
    [_row("E0", "1/1/01", "A", "B", "5", "1", "f1_resend", T + dt.timedelta(days=3)),
     _row("E0", "4/1/01", "A", "C", "x", "1", "f3", T + dt.timedelta(days=3))],
]


def _land(spark, folder, batch):
    spark.createDataFrame(batch, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _stream(spark, folder):
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_goal_totals_survive_restart_and_equal_batch(spark, tmp_folder):
    landing, out, ckpt = f"{tmp_folder}/in", f"{tmp_folder}/out", f"{tmp_folder}/ckpt"
    _land(spark, landing, BATCHES[0])
    _run(feeds.team_goal_totals_stream(_stream(spark, landing), out, ckpt, DRAIN))
    for b in BATCHES[1:]:
        _land(spark, landing, b)
    _run(feeds.team_goal_totals_stream(_stream(spark, landing), out, ckpt, DRAIN))
    got = sorted(map(tuple, feeds.read_team_goal_totals(spark, out).collect()))
    all_rows = spark.createDataFrame([r for b in BATCHES for r in b], FEED_SCHEMA)
    want = sorted(map(tuple, goals.team_total_goals(goals.with_match_year(all_rows)).collect()))
    assert got == want


def test_dedupe_emits_each_fixture_once_from_first_arrival(spark, tmp_folder):
    landing, out, ckpt = f"{tmp_folder}/in", f"{tmp_folder}/out", f"{tmp_folder}/ckpt"
    for i, b in enumerate(BATCHES):
        _land(spark, landing, b)
        _run(feeds.dedupe_stream(_stream(spark, landing), out, ckpt, DRAIN))
    rows = feeds.read_first_arrivals(spark, out, _stream(spark, landing).schema).collect()
    keys = [(r.div, r.match_date, r.home_team, r.away_team) for r in rows]
    assert len(keys) == len(set(keys)) == 4
    first = [r for r in rows if r.match_date == "1/1/01"][0]
    assert first.fthg == "2" and first.received_at == T


def test_earliest_lines_are_ranked_without_aggregating_whole_lines(spark):
    # Results made up for the test: a tie in time and file, a later line, and one without a league.
    lines = spark.createDataFrame(
        [("E0", "1/1/01", "A", "B", "2", T, "f"), ("E0", "1/1/01", "A", "B", None, T, "f"),
         ("E0", "1/1/01", "A", "B", "0", T + dt.timedelta(days=1), "a"), (None, "1/1/01", "A", "B", "1", T, "f")],
        "div string, match_date string, home_team string, away_team string, fthg string, received_at timestamp_ntz, source_file string",
    )
    first = feeds.earliest_lines(lines)
    assert [tuple(r) for r in first.collect()] == [("E0", "1/1/01", "A", "B", None, T, "f")]
    assert "Aggregate" not in first._jdf.queryExecution().executedPlan().toString()


def test_validation_split_is_exactly_once(spark, tmp_folder):
    landing, out, ckpt = f"{tmp_folder}/in", f"{tmp_folder}/out", f"{tmp_folder}/ckpt"
    _land(spark, landing, BATCHES[0])
    _run(feeds.validate_stream(_stream(spark, landing), out, ckpt, DRAIN))
    _land(spark, landing, BATCHES[1])
    _land(spark, landing, BATCHES[2])
    _run(feeds.validate_stream(_stream(spark, landing), out, ckpt, DRAIN))
    got = feeds.read_validated(spark, out)
    assert got.count() == 6
    assert got.where(~F.col("valid")).select("reasons").collect()[0][0] == "bad_goals"


def test_corrections_any_order_give_the_batch_result(spark, tmp_folder):
    from pitchlake.operators import standings

    cols = ", ".join(f"pos_{y} string" for y in range(2000, 2017))
    base = spark.createDataFrame(
        [("A",) + ("1",) * 17 + ("E0",), ("A",) + ("1",) * 17 + ("E0",), ("B",) + (None,) * 17 + ("E0",)],
        f"team string, {cols}, div string",
    )
    c_schema = "correction_id bigint, team string, year int, new_position string, issued_at timestamp_ntz, reason string"
    corrections = [
        (1, "A", 2001, "5", T, "r"),
        (2, "A", 2001, "6", T + dt.timedelta(days=1), "r"),
        (3, "A", 2001, "7", T + dt.timedelta(days=1), "r"),      # same time, larger id wins
        (4, "a", 2001, "9", T + dt.timedelta(days=5), "r"),      # unknown spelling
        (5, "B", 2003, None, T, "r"),
        (6, "B", 2004, "21", T, "r"),                            # invalid position
        (3, "A", 2001, "7", T + dt.timedelta(days=1), "r"),      # repeat
    ]
    landing, out, ckpt = f"{tmp_folder}/in", f"{tmp_folder}/out", f"{tmp_folder}/ckpt"
    for part in ([corrections[2], corrections[5]], [corrections[0], corrections[6]], [corrections[1], corrections[3], corrections[4]]):
        spark.createDataFrame(part, c_schema).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(c_schema).option("maxFilesPerTrigger", 1).parquet(landing)
        _run(feeds.corrections_upsert_stream(stream, base, out, ckpt, DRAIN))
    got = sorted(map(tuple, feeds.read_corrected_standings(spark, out).collect()), key=str)
    want, rejected = standings.apply_standing_corrections(base, spark.createDataFrame(corrections, c_schema))
    assert got == sorted(map(tuple, want.collect()), key=str)
    assert [r for r in got if r[0] == "A"][0][2] == "7"
    assert {r.rejection for r in rejected.collect()} == {"unknown_team", "bad_position"}


def test_ingest_stream_rejects_a_file_with_another_header(spark, tmp_folder):
    import os

    landing = tmp_folder[len("file:"):] if tmp_folder.startswith("file:") else tmp_folder
    os.makedirs(f"{landing}/in", exist_ok=True)
    # Made-up landing file whose columns are in another order than the feed's.
    cols = list(feeds.FEED_COLUMNS)
    cols[0], cols[1] = cols[1], cols[0]
    with open(f"{landing}/in/bad.csv", "w", encoding="utf-8") as f:
        f.write(",".join(cols) + "\n" + ",".join(["1"] * len(cols)) + "\n")
    q = feeds.ingest_landing_stream(spark, f"{tmp_folder}/in", f"{tmp_folder}/out", f"{tmp_folder}/ckpt", trigger=DRAIN)
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert q.exception() is not None


def test_weekly_goals_drop_lines_behind_the_watermark(spark, tmp_folder):
    landing, out, ckpt = f"{tmp_folder}/in", f"{tmp_folder}/out", f"{tmp_folder}/ckpt"
    batches = [
        [_row("E0", "3/1/01", "A", "B", "2", "1", "f1", T + WEEK), _row("E0", "4/1/01", "C", "D", "1", "0", "f1", T + WEEK)],
        # A match two months later moves the watermark past the first week.
        [_row("E0", "5/3/01", "A", "C", "0", "0", "f2", T + dt.timedelta(days=65))],
        # A line for the first week that lands after that: too late, dropped.
        [_row("E0", "2/1/01", "B", "D", "4", "4", "f3", T + dt.timedelta(days=66))],
    ]
    for b in batches:
        _land(spark, landing, b)
        _run(feeds.weekly_goals_stream(_stream(spark, landing), out, ckpt, DRAIN))
    weeks = {r.week_start.date(): (r.matches, r.goals) for r in feeds.read_weekly_goals(spark, out).collect()}
    # Weeks run Monday to Monday: 1 January 2001 was a Monday.
    assert weeks[dt.date(2001, 1, 1)] == (2, 4)
    assert weeks[dt.date(2001, 3, 5)] == (1, 0)
    assert len(weeks) == 2


def test_a_mistyped_year_drops_no_later_line(spark, tmp_folder):
    landing, out, ckpt = f"{tmp_folder}/in", f"{tmp_folder}/out", f"{tmp_folder}/ckpt"
    batches = [
        [_row("E0", "3/1/49", "A", "B", "2", "1", "f1", T + WEEK)],
        [_row("E0", "3/1/01", "C", "D", "1", "0", "f2", T + WEEK), _row("E0", "4/1/01", "A", "C", "2", "2", "f2", T + WEEK)],
    ]
    for b in batches:
        _land(spark, landing, b)
        _run(feeds.weekly_goals_stream(_stream(spark, landing), out, ckpt, DRAIN))
        _run(feeds.future_dated_lines_stream(_stream(spark, landing), f"{out}-future", f"{ckpt}-future", DRAIN))
    assert [(r.matches, r.goals) for r in feeds.read_weekly_goals(spark, out).collect()] == [(2, 5)]
    assert [r.match_date for r in spark.read.parquet(f"{out}-future").collect()] == ["3/1/49"]


def test_hourly_arrivals(spark, tmp_folder):
    landing, out, ckpt = f"{tmp_folder}/in", f"{tmp_folder}/out", f"{tmp_folder}/ckpt"
    for b in BATCHES:
        _land(spark, landing, b)
        _run(feeds.arrivals_per_hour_stream(_stream(spark, landing), out, ckpt, DRAIN))
    got = {r.window_start: r.lines for r in feeds.read_arrivals_per_hour(spark, out).collect()}
    assert got == {T: 3, T + dt.timedelta(hours=2): 1, T + dt.timedelta(days=3): 2}


def test_league_tables_follow_a_resend(spark, tmp_folder):
    landing, out, ckpt = f"{tmp_folder}/in", f"{tmp_folder}/out", f"{tmp_folder}/ckpt"
    later = [_row("E0", "2/1/01", "B", "A", "9", "0", "f9_resend", T + dt.timedelta(days=9)),
             _row("INT0", "2/1/01", "B", "A", "9", "0", "f9", T + dt.timedelta(days=9))]
    for b in [*BATCHES, later]:
        _land(spark, landing, b)
        _run(feeds.league_table_stream(_stream(spark, landing), out, ckpt, DRAIN))
    got = {r.team: (r.played, r.goals_for, r.points, r.position) for r in feeds.read_league_tables(spark, out).collect()}
    # A beat B 5-1 (resent), lost 0-9 (resent) and drew 1-1 with C.
    assert got == {"A": (3, 6, 4, 1), "B": (2, 10, 3, 2), "C": (1, 1, 1, 3)}


def test_a_batch_reads_only_the_columns_that_its_job_uses(spark, tmp_folder):
    _land(spark, f"{tmp_folder}/in", BATCHES[0])
    jobs = {"bursts": delivery_bursts_stream, "validate": feeds.validate_stream, "tables": feeds.league_table_stream}
    for name, job in jobs.items():
        query = job(_stream(spark, f"{tmp_folder}/in"), f"{tmp_folder}/{name}", f"{tmp_folder}/{name}-checkpoint", DRAIN)
        _run(query)
        plan = query._jsq.explainInternal(False)
        assert "received_at" in plan and "referee" not in plan and "b365h" not in plan, name


def test_merged_log_equals_the_plain_one(spark, tmp_folder):
    def write(log):
        for batch in range(7):
            log.write(spark.createDataFrame([(batch % 3, 10 - batch), (9, batch)], "k int, v int"), batch)
        # A batch that runs again after a merge that holds it changes nothing.
        log.write(spark.createDataFrame([(0, 7), (9, 3)], "k int, v int"), 3)
        return sorted(map(tuple, log.current().collect()))

    schema = spark.createDataFrame([], "k int, v int").schema
    for name, how in (("latest", {"key": ["k"]}), ("greatest", {"key": ["k"], "order": ["v"]}), ("groups", {"group": ["k"]})):
        plain = write(BatchLog(spark, f"{tmp_folder}/{name}", schema, **how))
        often = BatchLog(spark, f"{tmp_folder}/{name}-often", schema, merge_every=2, **how)
        assert write(often) == plain
        assert often.read().filter("batch_id > 5").count() <= often.read().count() < 14

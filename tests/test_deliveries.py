"""Streams over how lines are delivered, and the bounded logs behind such streams."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import types as T

from pitchlake.streaming.deliveries import (
    delivery_bursts_stream,
    read_delivery_bursts,
    read_resend_pairs,
    resend_pairs_stream,
)
from pitchlake.streaming.upserts import BATCH, BatchLog

DRAIN = {"availableNow": True}
START = dt.datetime(2012, 3, 1)
LINE = "div string, match_date string, home_team string, away_team string, fthg string, ftag string, received_at timestamp_ntz"


def drained(query):
    query.awaitTermination()
    assert query.exception() is None


def streamed(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def plain_bursts(lines, gap):
    """First and last time and number of lines of each burst, from sorted times."""
    found = []
    for div in {div for div, _ in lines}:
        times = sorted(t for d, t in lines if d == div)
        burst = [times[0]]
        for time in times[1:]:
            if time - burst[-1] > gap:
                found.append((div, burst[0], burst[-1], len(burst)))
                burst = []
            burst.append(time)
        found.append((div, burst[0], burst[-1], len(burst)))
    return sorted(found, key=str)


def test_bursts_whatever_the_batches(spark, tmp_folder):
    draw = random.Random(4)
    steps = [0, 1, 3600 * 5, 86_400, 86_401, 3600 * 40]
    lines, now = [], START
    for _ in range(240):
        now += dt.timedelta(seconds=draw.choice(steps), microseconds=draw.choice([0, 0, 1]))
        lines.append((draw.choice(["E1", "E1", "E1", None]), now))
    loads = [lines[:50], lines[50:51], lines[120:], lines[51:120]]  # the last two in the wrong order
    schema = "div string, received_at timestamp_ntz"
    for load in loads:
        spark.createDataFrame(load, schema).coalesce(1).write.mode("append").parquet(f"{tmp_folder}/in")
        source = streamed(spark, f"{tmp_folder}/in", schema)
        drained(delivery_bursts_stream(source, f"{tmp_folder}/out", f"{tmp_folder}/checkpoint", DRAIN))
    got = sorted((tuple(r) for r in read_delivery_bursts(spark, f"{tmp_folder}/out").collect()), key=str)
    assert got == plain_bursts(lines, dt.timedelta(days=1))


def test_resends_pair_with_the_deliveries_before_them(spark, tmp_folder):
    def line(day, hour=0, team="A", goals="1"):
        return ("E1", "01/03/12", team, "B", goals, "0", START + dt.timedelta(days=day, hours=hour))

    first = [line(0), line(0), line(1, goals="2"), line(2, team=None), line(5, team="C")]
    more = [line(200), line(210, team="C")]
    resent = [line(1, goals="3"), line(90, goals="4"), line(90, 1, goals="5"), line(2, team=None)]
    late = [line(205, goals="6"), line(209, team="C")]

    def land(rows, side):
        spark.createDataFrame(rows, LINE).coalesce(1).write.mode("append").parquet(f"{tmp_folder}/{side}")

    for delivered, answers in ((first, resent), (more, late)):
        land(delivered, "deliveries")
        land(answers, "resends")
        sides = [streamed(spark, f"{tmp_folder}/{side}", LINE) for side in ("deliveries", "resends")]
        drained(resend_pairs_stream(*sides, f"{tmp_folder}/out", f"{tmp_folder}/checkpoint", DRAIN))
    limit = dt.timedelta(days=90)
    want = Counter(
        (*d[:4], d[6], r[6], *d[4:6], *r[4:6])
        for d in first + more
        for r in resent + late
        if None not in d[:4] and d[:4] == r[:4] and dt.timedelta(0) < r[6] - d[6] <= limit
    )
    assert Counter(map(tuple, read_resend_pairs(spark, f"{tmp_folder}/out").collect())) == want and len(want) == 5


def folders(spark, pattern):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hadoop)
    return {status.getPath().getName() for status in found or []}


def test_merged_logs_keep_two_copies_and_prune_partitions(spark, tmp_folder):
    schema = T.StructType(
        [T.StructField("name", T.StringType()), T.StructField("season", T.IntegerType()), T.StructField("n", T.IntegerType())]
    )
    log = BatchLog(spark, f"{tmp_folder}/log", schema, key=["name", "season"], extra_partitions=["season"], merge_every=3)
    want = {}
    for batch in range(11):
        rows = [(f"a{batch % 4}", 2000 + batch % 2, batch), ("every", 2001, batch)]
        log.write(spark.createDataFrame(rows, schema), batch)
        want |= {row[:2]: row[2] for row in rows}
    assert {(r.name, r.season): r.n for r in log.current().collect()} == want
    assert folders(spark, f"{tmp_folder}/log-merged/v=*") == {"v=1", "v=2"}
    assert folders(spark, f"{tmp_folder}/log/*/{BATCH}=*") == {f"{BATCH}={b}" for b in range(6, 11)}
    plan = log.current().where("season = 2001")._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert len(filters) == 2 and all("season" in line.partition("PartitionFilters")[2].partition("]")[0] for line in filters)
    # Another run goes on with what this one left.
    again = BatchLog(spark, f"{tmp_folder}/log", schema, key=["name", "season"], extra_partitions=["season"], merge_every=3)
    again.write(spark.createDataFrame([("every", 2001, 11)], schema), 11)
    assert {(r.name, r.season): r.n for r in again.current().collect()} == want | {("every", 2001): 11}

"""Commit-log reports on a small log and listing built here."""

from __future__ import annotations

import datetime as dt

from pitchlake.operators import tablelog

LOG_SCHEMA = (
    "table_path string, version bigint, action string, path string, size_bytes bigint, partition_values string, "
    "deletion_timestamp timestamp_ntz, modification_time timestamp_ntz, data_change boolean, operation string, "
    "committed_at timestamp_ntz"
)
D = dt.datetime
T = "/lake/t"


def _log(spark):
    rows = [
        (T, 0, "commitInfo", None, None, None, None, None, True, "WRITE", D(2020, 1, 1)),
        (T, 0, "add", "team=Port%20A/a.parquet", 10, '{"team":"Port A"}', None, D(2020, 1, 1), True, None, D(2020, 1, 1)),
        (T, 0, "add", "b+c.parquet", 20, None, None, D(2020, 1, 1), True, None, D(2020, 1, 1)),
        (T, 0, "add", "b+c.parquet", 20, None, None, D(2020, 1, 1), True, None, D(2020, 1, 1)),
        (T, 1, "commitInfo", None, None, None, None, None, True, "DELETE", D(2020, 2, 1)),
        (T, 1, "remove", "b+c.parquet", None, None, D(2020, 2, 1), None, True, None, D(2020, 2, 1)),
        (T, 1, "add", "d.parquet", 40, None, None, D(2020, 2, 1), True, None, D(2020, 2, 1)),
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _listing(spark):
    rows = [
        (f"{T}/team=Port A/a.parquet", 10, D(2020, 1, 1)),
        (f"{T}/b+c.parquet", 20, D(2020, 1, 1)),
        (f"{T}/d.parquet", 40, D(2020, 2, 1)),
        (f"{T}/old.parquet", 5, D(2019, 1, 1)),
        (f"{T}/new.parquet", 6, D(2021, 1, 1)),
        (f"{T}/_delta_log/0.json", 1, D(2020, 1, 1)),
        (f"{T}/.a.parquet.crc", 1, D(2020, 1, 1)),
        ("/lake/other/x.parquet", 1, D(2020, 1, 1)),
    ]
    return spark.createDataFrame(rows, "path string, size_bytes bigint, modified_at timestamp_ntz")


def test_snapshots_and_history(spark):
    log = _log(spark)
    snap = {r.path: r.added_version for r in tablelog.snapshot_files_at_version(log).collect()}
    assert snap == {"team=Port%20A/a.parquet": 0, "d.parquet": 1}
    v0 = spark.createDataFrame([(T, 0), (T, 7)], "table_path string, version bigint")
    assert {r.path for r in tablelog.snapshot_files_at_version(log, v0).collect()} == {
        "team=Port%20A/a.parquet", "b+c.parquet"}
    hist = {r.version: r for r in tablelog.table_version_history(log).collect()}
    assert (hist[0].files_added, hist[0].bytes_added, hist[0].live_files, hist[0].operation) == (2, 30, 2, "WRITE")
    assert (hist[1].files_removed, hist[1].bytes_removed, hist[1].live_files) == (1, 0, 2)


def test_storage_classes_orphans_and_expiry(spark):
    log, listing = _log(spark), _listing(spark)
    usage = {(r["class"]): (r.files, r.bytes) for r in tablelog.table_storage_usage(listing, log).collect()}
    assert usage == {"live": (2, 50), "removed": (1, 20), "orphan": (2, 11)}
    orphans = {r.path: r.newer_than_last_commit for r in tablelog.orphan_files_report(listing, log).collect()}
    assert orphans == {f"{T}/old.parquet": False, f"{T}/new.parquet": True}
    stale = {r.path: r.reason for r in tablelog.expire_stale_files(listing, log, D(2020, 3, 1), 24).collect()}
    assert stale == {f"{T}/b+c.parquet": "removed", f"{T}/old.parquet": "untracked"}
    assert tablelog.expire_stale_files(listing, log, D(2020, 2, 1, 12), 24).count() == 1

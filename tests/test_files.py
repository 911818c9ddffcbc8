"""Landing CSV, Avro and Parquet round trips."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from pitchlake.sources import files


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write_text(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_keeps_text_exactly_and_reads_empty_as_null(spark, tmp_folder):
    folder = _local(tmp_folder)
    _write_text(f"{folder}/a.csv", 'div,team,ref\nE0, Leeds ,"a, ""b"""\nE1,,""\n')
    _write_text(f"{folder}/b.csv", 'div,team,ref\nE2,"multi\nline",x\n')
    df = files.read_csv_text(spark, f"{folder}/*.csv", multi_line=True)
    assert df.columns == ["div", "team", "ref"]
    assert dict(df.dtypes) == {"div": "string", "team": "string", "ref": "string"}
    rows = sorted(df.collect(), key=lambda r: r.div)
    assert rows[0] == ("E0", " Leeds ", 'a, "b"')
    assert rows[1] == ("E1", None, None)
    assert rows[2] == ("E2", "multi\nline", "x")


def test_csv_header_mismatch_is_an_error(spark, tmp_folder):
    folder = _local(tmp_folder)
    _write_text(f"{folder}/a.csv", "div,team\nE0,A\n")
    _write_text(f"{folder}/b.csv", "team,div\nB,E1\n")
    with pytest.raises(Exception):
        files.read_csv_text(spark, f"{folder}/*.csv").collect()


def test_csv_glob_without_files_is_an_error(spark, tmp_folder):
    with pytest.raises(Exception):
        files.read_csv_text(spark, f"{tmp_folder}/nothing/*.csv").collect()


def test_avro_partitioned_overwrite_replaces_the_folder(spark, tmp_folder):
    first = spark.createDataFrame([("a", "K1"), ("b", "K2"), ("b", "K2"), (None, None)], "v string, k string")
    files.write_avro(first, tmp_folder, ["k"])
    back = files.read_avro(spark, tmp_folder)
    assert back.columns == ["v", "k"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, first.collect()), key=str)
    second = spark.createDataFrame([("z", "K9")], "v string, k string")
    files.write_avro(second, tmp_folder, ["k"])
    assert [tuple(r) for r in files.read_avro(spark, tmp_folder).collect()] == [("z", "K9")]


def test_parquet_compact_writes_at_most_n_files(spark, tmp_folder):
    df = spark.range(1000).repartition(16)
    files.write_parquet_compact(df, tmp_folder, 3)
    n = len(glob.glob(f"{_local(tmp_folder)}/*.parquet"))
    assert 1 <= n <= 3
    assert spark.read.parquet(tmp_folder).count() == 1000
    files.write_parquet_compact(spark.range(5), tmp_folder, 3)
    assert spark.read.parquet(tmp_folder).count() == 5


def test_partitioned_parquet_layout_and_profile(spark, tmp_folder):
    df = spark.range(400).select(
        F.when(F.col("id") % 10 == 0, "INT0").otherwise(F.concat(F.lit("D"), (F.col("id") % 3).cast("string"))).alias("div"),
        F.col("id"),
    )
    files.write_parquet_partitioned(df, tmp_folder, "div", tasks=4)
    dirs = sorted(os.path.basename(d) for d in glob.glob(f"{_local(tmp_folder)}/div=*"))
    assert dirs == ["div=D0", "div=D1", "div=D2", "div=INT0"]
    for d in dirs:
        assert 1 <= len(glob.glob(f"{_local(tmp_folder)}/{d}/*.parquet")) <= 4
    back = files.read_partitioned_parquet(spark, tmp_folder, "div")
    assert back.columns == ["id", "div"] and back.count() == 400
    prof = {r.div: (r.rows, r.files) for r in files.partition_profile(back, "div").collect()}
    assert sum(v[0] for v in prof.values()) == 400 and prof["INT0"][0] == 40
    assert all(1 <= v[1] <= 4 for v in prof.values())


def test_a_line_break_inside_a_value_needs_the_option(spark, tmp_folder):
    folder = _local(f"{tmp_folder}/broken")
    _write_text(f"{folder}/a.csv", 'div,team,ref\nE2,"multi\nline",x\n')
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        files.read_csv_text(spark, f"{folder}/*.csv").collect()


def test_a_large_file_is_read_by_several_tasks(spark, tmp_folder):
    folder = _local(f"{tmp_folder}/large")
    _write_text(f"{folder}/a.csv", "div,team\n" + "E0,A club with a long name\n" * 20_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        df = files.read_csv_text(spark, f"{folder}/*.csv")
        assert df.rdd.getNumPartitions() >= 4 and df.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_large_partitioned_tables_are_written_by_more_tasks(spark, tmp_folder):
    df = spark.range(0, 4000, 1, 8).select((F.col("id") % 50).cast("string").alias("div"), "id")
    files.write_parquet_partitioned(df, tmp_folder, "div", tasks=4)
    written = glob.glob(f"{_local(tmp_folder)}/div=*/*.parquet")
    assert len({os.path.basename(f)[:10] for f in written}) > 4
    assert max(len(glob.glob(f"{_local(tmp_folder)}/div={k}/*.parquet")) for k in range(50)) <= 4
    assert files.read_partitioned_parquet(spark, tmp_folder, "div").distinct().count() == 4000


def test_a_partitioned_write_keeps_directories_open_and_restores_the_setting(spark, tmp_folder, monkeypatch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, seen = spark.conf.get(setting), []
    save = DataFrameWriter.parquet

    def watched(writer, path, *args, **kwargs):
        seen.append(int(spark.conf.get(setting)))
        return save(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    df = spark.range(0, 400, 1, 2).select((F.col("id") % 40).cast("string").alias("div"), "id")
    files.write_parquet_partitioned(df, tmp_folder, "div", tasks=1)
    assert seen == [files.OPEN_DIRECTORIES] and spark.conf.get(setting) == before
    assert files.read_partitioned_parquet(spark, tmp_folder, "div").distinct().count() == 400

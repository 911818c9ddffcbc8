"""Landing files with changing columns."""

from __future__ import annotations

from collections import Counter

import pytest

from pitchlake.plans.headers import ingest_by_name


def land(spark, folder, files):
    """One text file for each list of lines."""
    for lines in files:
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("append").text(folder)


def test_values_go_to_the_column_that_the_header_names(spark, tmp_folder):
    files = [
        ["div,home,BbMx>2.5", "E1,A,1.5", "E1,A,1.5", 'E2,"B, ""C""",'],
        ["", '"home",div', " x ,E3"],
        ["BbMx>2.5,div,home,extra", "2,E4,D,1"],
        ["home,div", ",E5"],
    ]
    land(spark, f"{tmp_folder}/in", files)
    got = ingest_by_name(spark, f"{tmp_folder}/in", f"{tmp_folder}/out", f"{tmp_folder}/missing", ["home", "never"])
    assert got.columns == ["home", "never", "BbMxGreaterThan2Point5", "div", "extra"]
    assert Counter(map(tuple, got.collect())) == {
        ("A", None, "1.5", "E1", None): 2,
        ('B, "C"', None, None, "E2", None): 1,
        (" x ", None, None, "E3", None): 1,
        ("D", None, "2", "E4", "1"): 1,
        (None, None, None, "E5", None): 1,
    }
    missing = spark.read.parquet(f"{tmp_folder}/missing").groupBy("missing").count().collect()
    assert dict(map(tuple, missing)) == {"never": 4, "extra": 3, "BbMx>2.5": 2}


@pytest.mark.parametrize("header", ["a,b,a", "a,b,A"])
def test_a_repeated_name_is_an_error(spark, tmp_folder, header):
    land(spark, f"{tmp_folder}/in", [["a,b", "1,2"], [header, "1,2,3"]])
    with pytest.raises(ValueError, match="twice"):
        ingest_by_name(spark, f"{tmp_folder}/in", f"{tmp_folder}/out", f"{tmp_folder}/missing")


def test_no_lines_at_all(spark, tmp_folder):
    land(spark, f"{tmp_folder}/in", [["a,b"]])
    assert ingest_by_name(spark, f"{tmp_folder}/in", f"{tmp_folder}/out", f"{tmp_folder}/missing").count() == 0

"""Column-name operators."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from pitchlake.functions.names import conform_schema, prefix_year_columns, sanitize_column_names


def test_sanitize_renames_only_illegal_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`BbMx>2.5` int, `BbAv<2.5` int, home int")
    out = sanitize_column_names(df)
    assert out.columns == ["BbMxGreaterThan2Point5", "BbAvLessThan2Point5", "home"]
    assert out.collect()[0] == (1, 2, 3)


def test_sanitize_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` int, aPointb int")
    with pytest.raises(ValueError):
        sanitize_column_names(df)


def test_prefix_years_drops_others_and_requires_every_year(spark):
    cols = ", ".join(f"pos_{y} string" for y in range(2000, 2017))
    df = spark.createDataFrame([("X",) + ("1",) * 17 + ("DIV",)], f"team string, {cols}, div string")
    out = prefix_year_columns(df)
    assert out.columns == ["team"] + [f"y{y}" for y in range(2000, 2017)]
    with pytest.raises(AnalysisException):
        prefix_year_columns(df.drop("pos_2003")).collect()


def test_conform_schema_binds_ignoring_case(spark):
    df = spark.createDataFrame([("a", "b", "c")], "Team string, DIV string, extra string")
    out = conform_schema(df, "team string, div string")
    assert out.columns == ["team", "div"] and out.collect()[0] == ("a", "b")


def test_conform_schema_errors(spark):
    df = spark.createDataFrame([("a", "b")], "Team string, team2 string")
    with pytest.raises(ValueError):
        conform_schema(df, "team string, div string")
    clash = spark.createDataFrame([("a", "b")], "Team string, tEAM string")
    with pytest.raises(ValueError):
        conform_schema(clash, "team string")

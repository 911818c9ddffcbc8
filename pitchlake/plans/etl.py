"""The three-stage batch ETL: landing CSV -> raw Avro -> prepared Parquet.

Stages are separate entry points linked only by folder paths:

* ``ingest``: both landing CSV feeds to Avro partitioned by batch id, with
  names made legal for Avro;
* ``distribute``: matches to Avro partitioned by calendar year, standings to
  one unpartitioned Avro table, batch tags dropped;
* ``statistics``: goals and published position per club and year, as Parquet.

Every write replaces its whole folder and no stage writes a folder it reads,
so any stage can be rerun, or restarted after a failure, with the same result.

Run a stage with ``python -m pitchlake.plans.etl <stage> --help``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.functions.names import STANDINGS_YEARS, prefix_year_columns, sanitize_column_names
from pitchlake.functions.text import col
from pitchlake.operators.goals import (
    YEAR,
    tag_batch_not_null,
    tag_batch_threshold,
    team_statistics,
    with_match_year,
)
from pitchlake.sources.files import read_avro, read_csv_text, write_avro, write_parquet_compact


@dataclass(frozen=True)
class FeedColumns:
    """What the landing files call the columns that the stages need; others keep their names.

    ``position`` is a pattern with ``{year}`` for the standings' year columns.
    """

    match_date: str = "match_date"
    home_team: str = "home_team"
    away_team: str = "away_team"
    home_goals: str = "fthg"
    away_goals: str = "ftag"
    over_under_books: str = "bbou"
    team: str = "team"
    position: str = "pos_{year}"


DEFAULT_COLUMNS = FeedColumns()


def ingest_matches(
    spark: SparkSession,
    landing: str,
    out: str,
    first_batch: int,
    second_batch: int,
    columns: FeedColumns = DEFAULT_COLUMNS,
    multi_line: bool = False,
) -> DataFrame:
    """Land match CSV files (a path or glob) as Avro partitioned by ``batch_id``.

    Set ``multi_line`` if quoted values hold line breaks; each file is then one task.
    """
    raw = sanitize_column_names(read_csv_text(spark, landing, multi_line=multi_line))
    tagged = tag_batch_threshold(raw, first_batch, second_batch, columns.over_under_books)
    write_avro(tagged, out, ["batch_id"])
    return read_ingested(spark, out)


def ingest_standings(
    spark: SparkSession,
    landing: str,
    out: str,
    first_batch: int,
    second_batch: int,
    columns: FeedColumns = DEFAULT_COLUMNS,
    multi_line: bool = False,
) -> DataFrame:
    """Land the standings CSV as Avro partitioned by ``batch_id``, years as ``y2000``...

    The batch is chosen by whether the 2006 cell is present.
    """
    raw = read_csv_text(spark, landing, multi_line=multi_line)
    tagged = tag_batch_not_null(raw, first_batch, second_batch, columns.position.format(year=2006))
    wide = prefix_year_columns(tagged, [columns.team, "batch_id"], STANDINGS_YEARS, columns.position)
    write_avro(wide, out, ["batch_id"])
    return read_ingested(spark, out, [columns.team, "batch_id"])


def read_ingested(spark: SparkSession, path: str, front: Sequence[str] = ()) -> DataFrame:
    """An ingested folder with ``batch_id`` recovered as int, ``front`` columns first."""
    df = read_avro(spark, path).withColumn("batch_id", F.col("batch_id").cast("int"))
    if front:
        order = list(front) + [c for c in df.columns if c not in front]
    else:
        order = [c for c in df.columns if c != "batch_id"] + ["batch_id"]
    return df.select(*[F.col(f"`{c}`") for c in order])


def distribute_matches(
    spark: SparkSession, ingested: str, out: str, columns: FeedColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Drop the batch tag, add the calendar year and rewrite matches by year.

    ``rebalance`` on the year spreads rows so each task writes few year
    directories, and the layout lets later readers prune years.
    """
    df = with_match_year(read_avro(spark, ingested).drop("batch_id"), columns.match_date)
    write_avro(df.hint("rebalance", YEAR), out, [YEAR])
    return read_raw_matches(spark, out)


def read_raw_matches(spark: SparkSession, path: str) -> DataFrame:
    """Raw matches with ``match_year_date`` as int (also when every year is NULL)."""
    df = read_avro(spark, path)
    return df.withColumn(YEAR, F.col(YEAR).cast("int"))


def distribute_standings(spark: SparkSession, ingested: str, out: str) -> DataFrame:
    """Drop the batch tag and rewrite standings as one unpartitioned Avro table."""
    df = read_avro(spark, ingested).drop("batch_id")
    write_avro(df, out)
    return read_avro(spark, out)


def statistics(
    spark: SparkSession,
    raw_matches: str,
    raw_standings: str,
    out: str,
    max_files: int | None = None,
    columns: FeedColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Goals and published position per club and year, written as compact Parquet."""
    matches = read_raw_matches(spark, raw_matches).select(
        col(columns.home_team).alias("home_team"),
        col(columns.away_team).alias("away_team"),
        col(columns.home_goals).alias("fthg"),
        col(columns.away_goals).alias("ftag"),
        YEAR,
    )
    standings = read_avro(spark, raw_standings)
    standings = standings.select(col(columns.team).alias("team"), *[f"y{year}" for year in STANDINGS_YEARS])
    result = team_statistics(matches, standings, YEAR, "y{year}")
    write_parquet_compact(result, out, max_files)
    return read_statistics(spark, out)


STATISTICS_SCHEMA = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField(YEAR, T.IntegerType()),
        T.StructField("total_goals", T.LongType()),
        T.StructField("epl_standing", T.StringType()),
    ]
)


def read_statistics(spark: SparkSession, path: str) -> DataFrame:
    """The prepared team statistics table."""
    return spark.read.schema(STATISTICS_SCHEMA).parquet(path)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m pitchlake.plans.etl")
    sub = p.add_subparsers(dest="stage", required=True)
    ing = sub.add_parser("ingest", help="landing CSV -> Avro by batch id")
    ing.add_argument("--matches-landing", required=True)
    ing.add_argument("--standings-landing", required=True)
    ing.add_argument("--matches-out", required=True)
    ing.add_argument("--standings-out", required=True)
    ing.add_argument("--first-batch", type=int, required=True)
    ing.add_argument("--second-batch", type=int, required=True)
    dis = sub.add_parser("distribute", help="Avro by batch -> Avro by year")
    dis.add_argument("--matches-in", required=True)
    dis.add_argument("--standings-in", required=True)
    dis.add_argument("--matches-out", required=True)
    dis.add_argument("--standings-out", required=True)
    st = sub.add_parser("statistics", help="raw Avro -> team statistics Parquet")
    st.add_argument("--matches-in", required=True)
    st.add_argument("--standings-in", required=True)
    st.add_argument("--out", required=True)
    st.add_argument("--max-files", type=int, default=None)
    ing.add_argument("--multi-line", action="store_true", help="quoted values hold line breaks")
    for stage in (ing, dis, st):
        for field in fields(FeedColumns):
            flag = f"--{field.name.replace('_', '-')}-column"
            stage.add_argument(flag, default=field.default, help="its name in the landing files")
    return p


def run_stage(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run one stage from command-line style arguments."""
    a = _parser().parse_args(list(argv))
    columns = FeedColumns(**{field.name: getattr(a, f"{field.name}_column") for field in fields(FeedColumns)})
    if a.stage == "ingest":
        batches = (a.first_batch, a.second_batch, columns, a.multi_line)
        ingest_matches(spark, a.matches_landing, a.matches_out, *batches)
        ingest_standings(spark, a.standings_landing, a.standings_out, *batches)
    elif a.stage == "distribute":
        distribute_matches(spark, a.matches_in, a.matches_out, columns)
        distribute_standings(spark, a.standings_in, a.standings_out)
    else:
        statistics(spark, a.matches_in, a.standings_in, a.out, a.max_files, columns)


def main(argv: Sequence[str] | None = None) -> None:
    import sys

    spark = SparkSession.builder.appName("pitchlake-etl").getOrCreate()
    run_stage(spark, sys.argv[1:] if argv is None else argv)


if __name__ == "__main__":
    main()

"""Goals per club and year, batch tagging, and the join to published standings.

A plain plan aggregates home goals and away goals in two passes and joins
them. Here each match is stacked into a home row and an away row
and grouped once, with a filtered sum and a presence flag per side: one scan
and one shuffle, partially aggregated on the map side, so a club that plays a
large share of all matches costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.names import STANDINGS_YEARS, unpivot_years
from pitchlake.functions.text import col, lenient_int, year_from_date

YEAR = "match_year_date"


def tag_batch(df: DataFrame, condition, first_batch: int, second_batch: int) -> DataFrame:
    """Add ``batch_id``: ``first_batch`` where ``condition`` is true, else ``second_batch``.

    A NULL condition takes the second batch.
    """
    return df.withColumn(
        "batch_id",
        F.when(F.coalesce(condition, F.lit(False)), F.lit(first_batch))
        .otherwise(F.lit(second_batch))
        .cast("int"),
    )


def tag_batch_threshold(
    df: DataFrame, first_batch: int, second_batch: int, column: str = "bbou", threshold: int = 30
) -> DataFrame:
    """Tag rows whose text ``column`` read leniently as int exceeds ``threshold``."""
    return tag_batch(df, lenient_int(column) > threshold, first_batch, second_batch)


def tag_batch_not_null(
    df: DataFrame, first_batch: int, second_batch: int, column: str = "pos_2006"
) -> DataFrame:
    """Tag rows whose ``column`` holds any value, junk and empty text included."""
    return tag_batch(df, col(column).isNotNull(), first_batch, second_batch)


def with_match_year(df: DataFrame, date_col: str = "match_date") -> DataFrame:
    """Add ``match_year_date``, the calendar year of a day-first date text."""
    return df.withColumn(YEAR, year_from_date(date_col))


def side_goals(matches: DataFrame, year_col: str = YEAR) -> DataFrame:
    """One row per match and side: ``team, match_year_date, side, goals``.

    ``side`` is ``home`` or ``away``; goals are read leniently. Rows without a
    team or a year are dropped.
    """
    sides = F.array(
        F.struct(
            col("home_team").alias("team"),
            F.lit("home").alias("side"),
            lenient_int("fthg").alias("goals"),
        ),
        F.struct(
            col("away_team").alias("team"),
            F.lit("away").alias("side"),
            lenient_int("ftag").alias("goals"),
        ),
    )
    return (
        matches.select(col(year_col).cast("int").alias(YEAR), F.inline(sides))
        .where(F.col("team").isNotNull() & F.col(YEAR).isNotNull())
        .select("team", YEAR, "side", "goals")
    )


def home_away_goal_sums(matches: DataFrame, year_col: str = YEAR) -> DataFrame:
    """Goals per (team, year, side); NULL goals are skipped, all-NULL sums are NULL."""
    return (
        side_goals(matches, year_col)
        .groupBy("team", YEAR, "side")
        .agg(F.sum("goals").cast("bigint").alias("goals"))
    )


def team_total_goals(matches: DataFrame, year_col: str = YEAR) -> DataFrame:
    """Home plus away goals per (team, year) for clubs with both a home and an away match.

    A side whose goals are all NULL makes the total NULL.
    """
    is_home = F.col("side") == "home"
    return (
        side_goals(matches, year_col)
        .groupBy("team", YEAR)
        .agg(
            F.sum(F.when(is_home, F.col("goals"))).alias("home_goals"),
            F.sum(F.when(~is_home, F.col("goals"))).alias("away_goals"),
            F.max(is_home.cast("int")).alias("has_home"),
            F.min(is_home.cast("int")).alias("no_away"),
        )
        .where((F.col("has_home") == 1) & (F.col("no_away") == 0))
        .select("team", YEAR, (F.col("home_goals") + F.col("away_goals")).cast("bigint").alias("total_goals"))
    )


# Per club and year and side: lines, those with readable goals, and their goals.
SUM_COLUMNS = ("home_lines", "away_lines", "home_known", "away_known", "home_goals", "away_goals")


def club_year_sums(matches: DataFrame, year_col: str = YEAR) -> DataFrame:
    """What ``matches`` add to each (team, year): the ``SUM_COLUMNS``.

    Sums of several sets of matches add up to those of all of them.
    """
    home = F.col("side") == "home"
    sides = {"home": home, "away": ~home}
    values = {f"{side}_lines": F.when(on, 1) for side, on in sides.items()}
    values |= {f"{side}_known": F.when(on & F.col("goals").isNotNull(), 1) for side, on in sides.items()}
    values |= {f"{side}_goals": F.when(on, F.col("goals")) for side, on in sides.items()}
    sums = [F.coalesce(F.sum(values[name]), F.lit(0)).cast("long").alias(name) for name in SUM_COLUMNS]
    return side_goals(matches, year_col).groupBy("team", YEAR).agg(*sums)


def totals_from_sums(sums: DataFrame) -> DataFrame:
    """``team_total_goals`` from the sums of ``club_year_sums``."""
    known = (F.col("home_known") > 0) & (F.col("away_known") > 0)
    return sums.where("home_lines > 0 and away_lines > 0").select(
        "team", YEAR, F.when(known, F.col("home_goals") + F.col("away_goals")).alias("total_goals")
    )


def unpivot_standings(
    standings: DataFrame, source: str = "pos_{year}", years: Sequence[int] = STANDINGS_YEARS
) -> DataFrame:
    """``team, match_year_date, epl_standing``: one row per standings row and year."""
    return unpivot_years(standings, ["team"], years, source, YEAR, "epl_standing")


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join on same-named keys: keys, then left columns, then right columns."""
    keys = list(keys)
    joined = left.join(right, keys, "inner")
    rest_left = [c for c in left.columns if c not in keys]
    rest_right = [c for c in right.columns if c not in keys]
    return joined.select(*[col(k) for k in keys], *[left[f"`{c}`"] for c in rest_left],
                         *[right[f"`{c}`"] for c in rest_right])


def team_statistics(
    matches: DataFrame,
    standings: DataFrame,
    year_col: str = YEAR,
    source: str = "pos_{year}",
    years: Sequence[int] = STANDINGS_YEARS,
) -> DataFrame:
    """Goals and published league position per club and calendar year.

    ``matches`` carries ``home_team, away_team, fthg, ftag`` and a year column;
    ``standings`` is wide, one column per year named by ``source``. Only the
    standings years can join, so matches are filtered to that range first,
    which prunes year directories of a year-partitioned source.
    """
    years = list(years)
    in_range = matches.where(col(year_col).cast("int").between(min(years), max(years)))
    totals = team_total_goals(in_range, year_col)
    return join_on_keys(totals, unpivot_standings(standings, source, years), ["team", YEAR])


def reconcile_statistics(matches: DataFrame, standings: DataFrame, years: Sequence[int] = STANDINGS_YEARS) -> DataFrame:
    """Where every goal of the feed ends up: ``match_year_date, fate, entries, goals``.

    Each match gives an entry per club. Its ``fate`` is ``kept`` if it is part of
    ``team_statistics``, or the first reason why not: ``no_year``, ``no_team``,
    ``one_side_only`` (the club has no home or no away match that year),
    ``no_standing`` (the standings lack the year or the club), ``unknown_total``
    (all goals of one side are unreadable). All entries of a club and year share
    a fate, so they are counted together first.
    """
    sides = F.array(
        F.struct(col("home_team").alias("team"), F.lit(True).alias("home"), lenient_int("fthg").alias("goals")),
        F.struct(col("away_team").alias("team"), F.lit(False).alias("home"), lenient_int("ftag").alias("goals")),
    )
    home = F.col("home")
    clubs = matches.select(YEAR, F.inline(sides)).groupBy(YEAR, "team").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("goals").alias("goals"),
        F.count(F.when(home, 1)).alias("at_home"),
        F.sum(F.when(home, F.col("goals"))).alias("home_goals"),
        F.sum(F.when(~home, F.col("goals"))).alias("away_goals"),
    )
    listed = standings.select(col("team").alias("listed")).distinct()
    fate = (
        F.when(F.col(YEAR).isNull(), "no_year")
        .when(F.col("team").isNull(), "no_team")
        .when((F.col("at_home") == 0) | (F.col("at_home") == F.col("entries")), "one_side_only")
        .when(~F.col(YEAR).between(min(years), max(years)) | F.col("listed").isNull(), "no_standing")
        .when(F.col("home_goals").isNull() | F.col("away_goals").isNull(), "unknown_total")
        .otherwise("kept")
    )
    return (
        clubs.join(listed, F.col("team") == F.col("listed"), "left")
        .groupBy(YEAR, fate.alias("fate"))
        .agg(F.sum("entries").alias("entries"), F.coalesce(F.sum("goals"), F.lit(0)).alias("goals"))
    )

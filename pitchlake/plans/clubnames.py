"""One name for every club across matches and standings, and the statistics built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.names import STANDINGS_YEARS
from pitchlake.functions.text import col
from pitchlake.operators.goals import YEAR, join_on_keys, team_total_goals, unpivot_standings, with_match_year
from pitchlake.operators.ratings import connected_team_components
from pitchlake.operators.renames import renamed_clubs
from pitchlake.operators.variants import folded
from pitchlake.plans.workspace import materialize


def chosen_names(matches: DataFrame, standings: DataFrame) -> DataFrame:
    """Every stored name with the name of its club: ``name, club, occurrences``.

    Names belong to one club if they share a folded form that isn't empty, or if
    ``renamed_clubs`` pairs them, also over several steps. The club takes its most
    frequent name; of equally frequent ones, the smaller.
    """
    names = matches.select(F.explode(F.array(col("home_team"), col("away_team"))).alias("name"))
    names = names.unionByName(standings.select(col("team").alias("name"))).where("name is not null")
    counts = names.groupBy("name").agg(F.count("*").alias("occurrences"))
    counts = materialize(counts.withColumn("folded", folded("name")), "club-name-counts")
    # Each name is linked to the first one of its folded form, so links are as many as names.
    first = counts.where("folded <> ''").groupBy("folded").agg(F.min("name").alias("first"))
    links = counts.join(first, "folded", "left").select("name", F.coalesce("first", "name").alias("other"))
    links = links.union(renamed_clubs(standings).select("name_a", "name_b"))
    clubs = connected_team_components(links.toDF("home_team", "away_team"))
    members = counts.join(clubs.select(F.col("team").alias("name"), "component"), "name")
    best = F.min(F.struct(-F.col("occurrences"), "name"))["name"]
    return members.join(members.groupBy("component").agg(best.alias("club")), "component").select(
        "name", "club", "occurrences"
    )


def with_chosen_names(df: DataFrame, names: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with the club's name in ``columns``. Everything else stays, repeated rows included."""
    changed = names.where("name <> club")
    renamed = df
    for i, column in enumerate(columns):
        other = changed.select(F.col("name").alias(f"_stored_{i}"), F.col("club").alias(f"_club_{i}"))
        renamed = renamed.join(other, col(column) == F.col(f"_stored_{i}"), "left")
    chosen = {column: F.coalesce(F.col(f"_club_{i}"), col(column)) for i, column in enumerate(columns)}
    return renamed.select(*[chosen.get(c, col(c)).alias(c) for c in df.columns])


def club_statistics(matches: DataFrame, standings: DataFrame, years: Sequence[int] = STANDINGS_YEARS) -> DataFrame:
    """Goals and published position, once per club and year.

    A club with several standings rows takes the smallest text that they hold for
    the year. Clubs without a row, or without both a home and an away match, are left out.
    """
    places = unpivot_standings(standings, years=years).groupBy("team", YEAR).agg(
        F.min("epl_standing").alias("epl_standing")
    )
    in_range = with_match_year(matches).where(F.col(YEAR).between(min(years), max(years)))
    # Both sides are grouped by these keys already, so neither has to be sent to all tasks.
    return join_on_keys(team_total_goals(in_range), places.hint("merge"), ["team", YEAR])


def unify_club_names(matches: DataFrame, standings: DataFrame, root: str) -> DataFrame:
    """Write ``club_names``, ``matches`` and ``standings`` with one name per club below the new folder ``root``.

    Returns the statistics over the rewritten tables.
    """
    read = matches.sparkSession.read
    chosen_names(matches, standings).write.parquet(f"{root}/club_names")
    names = read.parquet(f"{root}/club_names")
    with_chosen_names(matches, names, ["home_team", "away_team"]).write.parquet(f"{root}/matches")
    with_chosen_names(standings, names, ["team"]).write.parquet(f"{root}/standings")
    return club_statistics(read.parquet(f"{root}/matches"), read.parquet(f"{root}/standings"))

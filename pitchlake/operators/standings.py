"""Operators over the wide published standings and their corrections.

Standings are one row per club with one text column per year. Most analyses
unpivot them to (team, year, cell) first; a club has at most seventeen such
rows per standings row, so groups here are small and bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.names import STANDINGS_YEARS, unpivot_years
from pitchlake.functions.text import col, digits_int
from pitchlake.plans.workspace import materialize

FIRST_YEAR, LAST_YEAR = STANDINGS_YEARS[0], STANDINGS_YEARS[-1]
# A valid corrected position: 1 to 20, digits only, no leading zero.
POSITION_PATTERN = r"^([1-9]|1[0-9]|20)\z"


def long_standings(standings: DataFrame, ids=("team",), source: str = "pos_{year}") -> DataFrame:
    """``ids, year, cell``: one row per standings row and year, NULL cells kept."""
    return unpivot_years(standings, list(ids), STANDINGS_YEARS, source, "year", "cell")


def best_positions(standings: DataFrame) -> DataFrame:
    """Per (team, year) the smallest digits-only position among the club's rows."""
    return (
        long_standings(standings)
        .select("team", "year", digits_int("cell").alias("position"))
        .groupBy("team", "year")
        .agg(F.min("position").alias("position"))
    )


def standings_year_over_year(standings: DataFrame) -> DataFrame:
    """Position change per club between consecutive years (positive when it climbed)."""
    pos = best_positions(standings).where(F.col("position").isNotNull())
    w = Window.partitionBy("team").orderBy("year")
    return (
        pos.select(
            "team",
            "year",
            F.lag("year").over(w).alias("previous_year"),
            F.lag("position").over(w).alias("previous_position"),
            "position",
        )
        .where(F.col("previous_year") == F.col("year") - 1)
        .select(
            "team",
            "year",
            "previous_position",
            "position",
            (F.col("previous_position") - F.col("position")).alias("change"),
        )
    )


def standings_position_ties(standings: DataFrame) -> DataFrame:
    """Places held by two or more clubs in a league and year, with the sorted names.

    Club names are gathered as a set, so repeated standings rows need no
    separate distinct pass.
    """
    cells = long_standings(standings, ("team", "div")).select(
        "div", "year", "team", digits_int("cell").alias("position")
    )
    return (
        cells.where(F.col("position").isNotNull())
        .groupBy("div", "year", "position")
        .agg(F.sort_array(F.collect_set("team")).alias("teams"))
        .withColumn("clubs", F.size("teams").cast("bigint"))
        .where(F.col("clubs") >= 2)
        .select("div", "year", "position", "clubs", "teams")
    )


def standings_gaps(standings: DataFrame) -> DataFrame:
    """Years a club is absent between two years it appears, with the gap's length."""
    present = (
        long_standings(standings)
        .groupBy("team", "year")
        .agg(F.max(F.col("cell").isNotNull().cast("int")).alias("present"))
    )
    by_team = Window.partitionBy("team")
    upto = Window.partitionBy("team").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    marked = present.select(
        "team",
        "year",
        "present",
        F.min(F.when(F.col("present") == 1, F.col("year"))).over(by_team).alias("first"),
        F.max(F.when(F.col("present") == 1, F.col("year"))).over(by_team).alias("last"),
        F.sum("present").over(upto).alias("island"),
    )
    gaps = marked.where(
        (F.col("present") == 0) & (F.col("year") > F.col("first")) & (F.col("year") < F.col("last"))
    )
    run = Window.partitionBy("team", "island")
    return gaps.select(
        "team", "year", F.count(F.lit(1)).over(run).cast("int").alias("gap_length")
    )


def computed_vs_published_position(table: DataFrame, standings: DataFrame) -> DataFrame:
    """Positions computed from results against the published ones, per club, year and league.

    ``table`` is a league table by season; season ``y`` meets standings year ``y``.
    Differing rows of a club give the smallest digits-only position; repeated
    rows cannot change a minimum, so they need no separate distinct pass.
    """
    published = best_positions(standings)
    computed = table.where(F.col("season").between(FIRST_YEAR, LAST_YEAR)).select(
        "team", F.col("season").alias("year"), "div", F.col("position").alias("computed_position")
    )
    return computed.join(published, ["team", "year"], "inner").select(
        "team",
        "year",
        "div",
        "computed_position",
        F.col("position").alias("published_position"),
        (F.col("computed_position") - F.col("position")).alias("difference"),
    )


def check_corrections(corrections: DataFrame, standings: DataFrame) -> DataFrame:
    """Distinct corrections (by ``correction_id``) with a ``rejection`` reason when invalid.

    Valid: the team is spelled exactly as some standings team, the year is a
    standings year and the new position is NULL or ``1``...``20``.
    """
    teams = standings.select(F.col("team").alias("known_team")).distinct()
    once = corrections.dropDuplicates(["correction_id"])
    joined = once.join(teams, once["team"] == teams["known_team"], "left")
    pos = col("new_position")
    reason = (
        F.when(F.col("known_team").isNull(), F.lit("unknown_team"))
        .when(~F.col("year").between(FIRST_YEAR, LAST_YEAR), F.lit("year_out_of_range"))
        .when(pos.isNotNull() & ~F.coalesce(pos.rlike(POSITION_PATTERN), F.lit(False)),
              F.lit("bad_position"))
    )
    return joined.withColumn("rejection", reason).drop("known_team")


def winning_corrections(valid: DataFrame) -> DataFrame:
    """Per (team, year) the latest valid correction: by ``issued_at``, then ``correction_id``."""
    latest = F.max(F.struct("issued_at", "correction_id", "new_position")).alias("w")
    return valid.groupBy("team", "year").agg(latest).select(
        "team",
        "year",
        F.col("w.issued_at").alias("issued_at"),
        F.col("w.correction_id").alias("correction_id"),
        F.col("w.new_position").alias("new_position"),
    )


def apply_cells(standings: DataFrame, winners: DataFrame, source: str = "pos_{year}") -> DataFrame:
    """Standings with each winner's cell replaced; other cells and rows unchanged.

    Winners are pivoted to one row per team (at most seventeen cells), so the
    join to the standings is on team alone and keeps every standings row.
    """
    per_team = winners.groupBy(F.col("team").alias("w_team")).agg(
        *[
            F.max(F.when(F.col("year") == y, F.struct(F.lit(True).alias("set"), "new_position")))
            .alias(f"w{y}")
            for y in STANDINGS_YEARS
        ]
    )
    joined = standings.join(per_team, standings["team"] == per_team["w_team"], "left")
    out = []
    for c in standings.columns:
        year = next((y for y in STANDINGS_YEARS if source.format(year=y) == c), None)
        if year is None:
            out.append(standings[f"`{c}`"])
        else:
            w = F.col(f"w{year}")
            out.append(F.when(w.isNotNull(), w["new_position"]).otherwise(standings[f"`{c}`"]).alias(c))
    return joined.select(*out)


def apply_standing_corrections(standings: DataFrame, corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(corrected standings, rejected corrections with their reason)."""
    checked = check_corrections(corrections, standings)
    valid = checked.where(F.col("rejection").isNull()).drop("rejection")
    rejected = checked.where(F.col("rejection").isNotNull())
    return apply_cells(standings, winning_corrections(valid)), rejected


def standings_cell_history(
    standings: DataFrame, corrections: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Every valid correction in issue order with the cell value before and after it.

    The first correction's old value is the standings cell when all of the
    club's rows agree on it, else NULL.

    A correction's old value is the previous correction of its cell. One cell
    may hold a large share of all corrections, so the rows are range
    partitioned on the whole order key (team, year, issued_at, correction_id)
    instead of grouped by cell: a busy cell then spans several tasks. Each
    task takes the previous row within its own range, and the first row of a
    range takes the last row of the range before it, from a summary with one
    row per partition.
    """
    checked = check_corrections(corrections, standings)
    valid = checked.where(F.col("rejection").isNull()).select(
        "team", "year", "correction_id", "issued_at", "new_position"
    )
    cells = (
        long_standings(standings)
        .groupBy("team", "year")
        .agg(
            F.count_distinct("cell").alias("values"),
            F.max(F.col("cell").isNull().cast("int")).alias("has_null"),
            F.max("cell").alias("cell"),
        )
        .select(
            "team",
            "year",
            F.when((F.col("values") == 1) & (F.col("has_null") == 0), F.col("cell")).alias("cell"),
        )
    )
    order = ["team", "year", "issued_at", "correction_id"]
    n = partitions or int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The partition number is written with the rows so every branch below
    # sees the same ranges.
    ranged = materialize(
        valid.repartitionByRange(n, *order).withColumn("part", F.spark_partition_id()),
        "cell-corrections",
    )
    # Ranges are in key order, so a range's predecessor is the last row of the
    # previous non-empty range. One row per partition: safe to order globally
    # and to broadcast.
    last = ranged.groupBy("part").agg(F.max(F.struct(*order, "new_position")).alias("last"))
    before = last.select(
        "part", F.lag("last").over(Window.orderBy("part")).alias("before")
    )
    w = Window.partitionBy("part", "team", "year").orderBy("issued_at", "correction_id")
    local = ranged.select(
        *order,
        "part",
        "new_position",
        (F.row_number().over(w) == 1).alias("range_first"),
        F.lag("new_position").over(w).alias("local_old"),
    )
    b = F.col("before")
    same_cell = b.isNotNull() & (b["team"] == F.col("team")) & (b["year"] == F.col("year"))
    hist = (
        local.join(F.broadcast(before), "part", "left")
        .join(cells, ["team", "year"], "left")
        .select(
            "team",
            "year",
            "correction_id",
            "issued_at",
            F.when(~F.col("range_first"), F.col("local_old"))
            .when(same_cell, b["new_position"])
            .otherwise(F.col("cell"))
            .alias("old_position"),
            "new_position",
        )
    )
    return hist.withColumn("applied", ~F.col("new_position").eqNullSafe(F.col("old_position")))


def standings_known_at_match(fixtures: DataFrame, standings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Both clubs' places of the season before each fixture, as they were known when its day began.

    ``fixtures`` are clean fixtures. Returns ``div, season, match_date, home_team,
    away_team, home_last_place, away_last_place``. A place is the last valid
    correction issued before the day, or else the cell that all of the club's
    standings rows agree on. Later corrections never change it.

    A day only needs the last correction of each day before it. Corrections and
    match days are therefore reduced to one row a club, season and day before they
    are put in order, so a club with very many of either gives a short list.
    """
    last = F.max(F.struct("issued_at", "correction_id", "new_position"))
    checked = check_corrections(corrections, standings).where("rejection is null")
    known = checked.groupBy("team", "year", F.date_add(F.to_date("issued_at"), 1).alias("day")).agg(last.alias("known"))
    sides = F.explode(F.array("home_team", "away_team")).alias("team")
    asked = fixtures.select(sides, (F.col("season") - 1).alias("year"), F.col("match_date").alias("day")).distinct()
    so_far = Window.partitionBy("team", "year").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = (
        known.withColumn("asked", F.lit(False))
        .unionByName(asked.withColumns({"known": F.lit(None).cast(known.schema["known"].dataType), "asked": F.lit(True)}))
        .groupBy("team", "year", "day")
        .agg(F.max("known").alias("known"), F.max("asked").alias("asked"))
        .withColumn("known", F.last("known", ignorenulls=True).over(so_far))
        .where("asked")
    )
    cells = long_standings(standings).groupBy("team", "year").agg(
        F.when(F.min(F.struct("cell")) == F.max(F.struct("cell")), F.max("cell")).alias("cell")
    )
    place = F.when(F.col("known").isNotNull(), F.col("known.new_position")).otherwise(F.col("cell"))
    places = days.join(cells, ["team", "year"], "left").select("team", "year", "day", place.alias("place"))

    def of(side: str) -> DataFrame:
        return places.select(
            F.col("team").alias(f"{side}_team"),
            (F.col("year") + 1).alias("season"),
            F.col("day").alias("match_date"),
            F.col("place").alias(f"{side}_last_place"),
        )

    joined = fixtures.join(of("home"), ["home_team", "season", "match_date"])
    joined = joined.join(of("away"), ["away_team", "season", "match_date"])
    return joined.select(
        "div", "season", "match_date", "home_team", "away_team", "home_last_place", "away_last_place"
    )


def completed_standings(standings: DataFrame, table: DataFrame) -> DataFrame:
    """Standings in their wide form, one row per league and club, with gaps filled from results.

    ``table`` is the league table per season. A cell is the smallest published
    place from 1 to 20 among the club's rows, or else its place in the table.
    ``filled`` counts the cells of the second kind.
    """
    cell = digits_int("cell")
    published = long_standings(standings, ["div", "team"]).select(
        "div", "team", "year", F.when(cell.between(1, 20), cell).alias("published"), F.lit(None).cast("int").alias("computed")
    )
    computed = table.where(F.col("season").between(FIRST_YEAR, LAST_YEAR)).select(
        "div", "team", F.col("season").alias("year"), F.lit(None).cast("int").alias("published"), F.col("position").alias("computed")
    )
    places = {}
    for year in STANDINGS_YEARS:
        own = F.col("year") == year
        places[year] = [F.min(F.when(own, F.col(c))) for c in ("published", "computed")]
    filled = sum(((a.isNull() & b.isNotNull()).cast("int") for a, b in places.values()), F.lit(0))
    return published.unionByName(computed).groupBy("div", "team").agg(
        *[F.coalesce(*both).alias(f"pos_{year}") for year, both in places.items()], filled.alias("filled")
    )


def league_size_check(table: DataFrame, standings: DataFrame) -> DataFrame:
    """Clubs per league season computed from results against clubs holding a published place.

    ``table`` is a league table by season. Published clubs are the distinct
    standings teams of that league with a non-NULL cell for the year. Seasons
    outside the standings years are left out; a side with no clubs counts 0.
    """
    computed = (
        table.where(F.col("season").between(FIRST_YEAR, LAST_YEAR))
        .groupBy("div", "season")
        .agg(F.count_distinct("team").alias("computed_clubs"))
    )
    published = (
        long_standings(standings, ("team", "div"))
        .where(F.col("cell").isNotNull())
        .groupBy("div", F.col("year").alias("season"))
        .agg(F.count_distinct("team").alias("published_clubs"))
    )
    both = computed.join(published, ["div", "season"], "full")
    c, p = F.coalesce("computed_clubs", F.lit(0)), F.coalesce("published_clubs", F.lit(0))
    return both.select(
        "div", "season", c.alias("computed_clubs"), p.alias("published_clubs"), (c - p).alias("difference")
    )

"""A results warehouse: leagues, clubs and matches under numeric ids that later loads keep.

Matches are stored by season and name their league and clubs by id. Each keeps
the delivery its goals came from, so that loads can come in any order and be
repeated: the preferred delivery is the greatest one, whichever load brought it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.functions.text import season_of
from pitchlake.operators.feed import with_checks
from pitchlake.plans.changes import Journal, is_any, read_if_written, replace_partitions
from pitchlake.plans.versioned import VersionedTable, delete_folders

MATCH_KEY = ("season", "league_id", "match_date", "home_club_id", "away_club_id")
# Deliveries of a match compare by these fields in this order.
DELIVERY = (
    "received_at timestamp_ntz, source_file string, match_date string, fthg string, ftag string, "
    "home_goals int, away_goals int"
)
MATCH_SCHEMA = (
    f"match_id long, league_id long, match_date date, home_club_id long, away_club_id long, "
    f"delivery struct<{DELIVERY}>, season int"
)
# ``monotonically_increasing_id`` holds the task above this many bits and the row within it below.
ROW_BITS = 33


class ResultsWarehouse:
    """Leagues, clubs and matches below the folder ``root``. One job at a time may load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.journal = Journal(spark, f"{self.root}/journal")
        self._tables = {name: VersionedTable(spark, f"{self.root}/{name}") for name in ("leagues", "clubs")}

    def leagues(self) -> DataFrame:
        """``id`` and ``name`` of every league."""
        return self._names("leagues")

    def clubs(self) -> DataFrame:
        """``id`` and ``name`` of every club."""
        return self._names("clubs")

    def matches(self) -> DataFrame:
        """Every match with its ids and the names they stand for."""
        league = self.leagues().select(F.col("id").alias("league_id"), F.col("name").alias("div"))
        clubs = self.clubs()
        home = clubs.select(F.col("id").alias("home_club_id"), F.col("name").alias("home_team"))
        away = clubs.select(F.col("id").alias("away_club_id"), F.col("name").alias("away_team"))
        named = self._matches().join(league, "league_id").join(home, "home_club_id").join(away, "away_club_id")
        return named.select(
            "match_id",
            "league_id",
            "div",
            "season",
            "match_date",
            "home_club_id",
            "home_team",
            "away_club_id",
            "away_team",
            "delivery.home_goals",
            "delivery.away_goals",
        )

    def load(self, lines: DataFrame) -> None:
        """Add the valid lines of the raw feed that name a league.

        Lines with equal league, day and clubs are one match, across all loads.
        Its goals come from the latest delivery, then the larger file name. Only
        the seasons of these lines are rewritten. After a stop, load the lines again.
        """
        self._finish_loads()
        change = Journal.new_change()
        fields = [F.col(field.split()[0]) for field in DELIVERY.split(", ")]
        usable = with_checks(lines).where("valid and div is not null")
        found = usable.groupBy("div", F.col("match_day").alias("day"), "home_team", "away_team").agg(
            F.max(F.struct(*fields)).alias("delivery")
        )
        found = self._written(found, f"{change}-found")
        self._add_names("leagues", found.select(F.col("div").alias("name")), change)
        self._add_names("clubs", found.select(F.explode(F.array("home_team", "away_team")).alias("name")), change)
        leagues, clubs = self.leagues(), self.clubs()
        keyed = (
            found.join(leagues.select(F.col("id").alias("league_id"), F.col("name").alias("div")), "div")
            .join(clubs.select(F.col("id").alias("home_club_id"), F.col("name").alias("home_team")), "home_team")
            .join(clubs.select(F.col("id").alias("away_club_id"), F.col("name").alias("away_team")), "away_team")
            .select(
                F.lit(None).cast("long").alias("match_id"),
                "league_id",
                F.col("day").alias("match_date"),
                "home_club_id",
                "away_club_id",
                "delivery",
                season_of(F.col("day")).alias("season"),
            )
        )
        seasons = [r[0] for r in found.select(season_of(F.col("day"))).distinct().collect()]
        if seasons:
            stored = self._matches()
            merged = (
                stored.where(is_any("season", seasons))
                .unionByName(keyed)
                .groupBy(*MATCH_KEY)
                .agg(F.max("match_id").alias("match_id"), F.max("delivery").alias("delivery"))
            )
            self._written(self._numbered(merged, "match_id", stored, f"{change}-merged"), change)
            self.journal.ready(change, "load", seasons)
            self._finish_loads()
        delete_folders(self.spark, f"{self.root}/changes/{change}*")

    def _matches(self) -> DataFrame:
        return read_if_written(self.spark, f"{self.root}/matches", MATCH_SCHEMA)

    def _names(self, table: str) -> DataFrame:
        if self._tables[table].current_version() is None:
            return self.spark.createDataFrame([], "id long, name string")
        return self._tables[table].read()

    def _written(self, rows: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/changes/{name}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _numbered(self, rows: DataFrame, id_column: str, stored: DataFrame, name: str) -> DataFrame:
        """``rows`` with an id above all those in ``stored`` where they have none.

        The rows are written first, so that a repeated task gives the same ids.
        """
        top = stored.agg(F.max(id_column)).first()[0] or 0
        placed = self._written(rows.withColumn("place", F.monotonically_increasing_id()), name)
        placed = placed.withColumns(
            {"task": F.shiftright("place", ROW_BITS), "row": F.col("place") % F.lit(1 << ROW_BITS)}
        )
        before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
        tasks = placed.groupBy("task").agg(F.max("row").alias("last"))  # one row per task
        tasks = tasks.select("task", F.coalesce(F.sum(F.col("last") + 1).over(before), F.lit(0)).alias("before"))
        new_id = F.col("before") + F.col("row") + F.lit(top + 1)
        numbered = placed.join(F.broadcast(tasks), "task")
        return numbered.withColumn(id_column, F.coalesce(id_column, new_id)).select(*rows.columns)

    def _add_names(self, table: str, names: DataFrame, change: str) -> None:
        known = self._names(table)
        new = names.distinct().join(known, "name", "left_anti").select(F.lit(None).cast("long").alias("id"), "name")
        numbered = self._numbered(new, "id", known, f"{change}-{table}")
        if not numbered.isEmpty():
            self._tables[table].overwrite(known.unionByName(numbered), "LOAD")
            self._tables[table].keep_last(2)  # who still reads the version before can go on

    def _finish_loads(self) -> None:
        for entry in self.journal.unfinished():
            rows = self.spark.read.schema(MATCH_SCHEMA).parquet(f"{self.root}/changes/{entry['change']}")
            replace_partitions(rows.hint("rebalance", "season"), f"{self.root}/matches", "season", entry["years"])
            self.journal.finish(entry["change"])


def load_in_two_parts(warehouse: ResultsWarehouse, lines: DataFrame, since: _dt.datetime) -> None:
    """Load what was received before ``since``, then the rest."""
    late = F.col("received_at") >= F.lit(since).cast("timestamp_ntz")
    warehouse.load(lines.where(~late))
    warehouse.load(lines.where(late))

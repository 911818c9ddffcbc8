"""Team statistics kept up to date from new match lines alone.

Beside the statistics, the store keeps what each load added to the goals of
every club and year. A refresh counts its new files, adds up the loads of the
years that changed and rewrites those years. Earlier lines are not read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.names import STANDINGS_YEARS
from pitchlake.functions.text import col
from pitchlake.operators.goals import (
    SUM_COLUMNS,
    YEAR,
    club_year_sums,
    join_on_keys,
    totals_from_sums,
    unpivot_standings,
    with_match_year,
)
from pitchlake.plans.changes import Journal, is_any, read_if_written, replace_partitions
from pitchlake.plans.etl import DEFAULT_COLUMNS, STATISTICS_SCHEMA, FeedColumns
from pitchlake.sources.files import read_csv_text

SUMS_SCHEMA = f"team string, {', '.join(f'{c} long' for c in SUM_COLUMNS)}, change string, {YEAR} int"
# Loads that are added up before they are merged into one.
MERGE_AFTER = 20


class StatisticsStore:
    """Goals and published position per club and year in ``<root>/table``, one directory per year.

    ``standings`` is the wide standings table, whose year columns are named by
    ``position``. Only its years can be in the table. One job at a time may
    change a store; each starts by finishing what an earlier one left undone.
    """

    def __init__(self, spark: SparkSession, root: str, standings: DataFrame, position: str = "pos_{year}"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.standings = unpivot_standings(standings, position)
        self.journal = Journal(spark, f"{self.root}/journal")

    def read(self) -> DataFrame:
        """The statistics as of the last change."""
        return read_if_written(self.spark, f"{self.root}/table", STATISTICS_SCHEMA).select(STATISTICS_SCHEMA.names)

    def refresh(self, landing: str, columns: FeedColumns = DEFAULT_COLUMNS) -> list[str]:
        """Count the CSV files of ``landing`` (a path or glob) that no earlier refresh counted.

        Returns their paths. A file is known by its path, so one that is offered
        again, or after a stopped run, counts once. Repeated lines each count.
        """
        self.recover()
        offered = self.spark.read.format("binaryFile").load(landing).select(F.col("path").alias("file"))
        counted = [r["change"] for r in self.journal.entries() if r["kind"] == "files"]
        known = read_if_written(self.spark, f"{self.root}/files", "file string, change string").join(
            self.spark.createDataFrame([(c,) for c in counted], "change string"), "change", "left_semi"
        )
        new = sorted(r["file"] for r in offered.join(known, "file", "left_anti").collect())  # as many as Spark lists to read them
        if not new:
            return []
        lines = with_match_year(read_csv_text(self.spark, new), columns.match_date).select(
            col(columns.home_team).alias("home_team"),
            col(columns.away_team).alias("away_team"),
            col(columns.home_goals).alias("fthg"),
            col(columns.away_goals).alias("ftag"),
            YEAR,
        )
        change = self.journal.new_change()
        files = self.spark.createDataFrame([(f,) for f in new], "file string")
        files.write.parquet(f"{self.root}/files/change={change}")
        self.count(lines, change, "files")
        self.recover()
        return new

    def count(self, lines: DataFrame, change: str, kind: str, sign: int = 1) -> None:
        """Store what ``lines`` add to the goals of each club and year (or take away, with ``sign`` -1).

        The statistics follow with the next ``recover``. The same ``change``
        again, with the same lines, counts once.
        """
        sums = club_year_sums(lines.where(col(YEAR).between(min(STANDINGS_YEARS), max(STANDINGS_YEARS))))
        signed = sums.select("team", YEAR, *[(F.col(c) * sign).alias(c) for c in SUM_COLUMNS])
        stored = self._store(signed, change)
        self.journal.ready(change, kind, sorted(r[0] for r in stored.select(YEAR).distinct().collect()))

    def recover(self) -> None:
        """Bring the statistics of all years with uncounted changes up to date."""
        pending = self.journal.unfinished()
        years = sorted({year for r in pending for year in r["years"]})
        if years:
            totals = totals_from_sums(self._sums(years))
            standings = self.standings.where(is_any(YEAR, years))
            result = join_on_keys(totals, standings, ["team", YEAR]).repartition(YEAR)
            replace_partitions(result, f"{self.root}/table", YEAR, years)
        for r in pending:
            self.journal.finish(r["change"])
        live = self._live()
        if len(live) > MERGE_AFTER:
            merged = self.journal.new_change()
            self._store(self._sums(STANDINGS_YEARS), merged)
            self.journal.ready(merged, "merge", replaces=live)
            self.journal.finish(merged)

    def _store(self, sums: DataFrame, change: str) -> DataFrame:
        folder = f"{self.root}/sums/change={change}"
        sums.repartition(YEAR).write.mode("overwrite").partitionBy(YEAR).parquet(folder)
        return read_if_written(self.spark, folder, SUMS_SCHEMA.replace("change string, ", ""))

    def _live(self) -> list[str]:
        """The changes whose sums count: those that no merge stands for."""
        entries = self.journal.entries()
        replaced = {old for r in entries for old in r["replaces"]}
        return [r["change"] for r in entries if r["change"] not in replaced]

    def _sums(self, years: Sequence[int]) -> DataFrame:
        """Sums per club and year over all loads that count."""
        stored = read_if_written(self.spark, f"{self.root}/sums", SUMS_SCHEMA)
        chosen = stored.where(F.col("change").isin(self._live()) & is_any(YEAR, years))
        return chosen.groupBy("team", YEAR).agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])

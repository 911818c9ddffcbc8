"""Structured Streaming jobs over the match feed and the standings corrections.

Every job takes a streaming DataFrame (or a landing folder), output folders
and a checkpoint folder, starts the query and returns it. Progress and state
live in the checkpoint, so a stopped job restarted on the same folders goes on
where it left off without losing or repeating input. Sinks are either Spark's
exactly-once file sink or ``foreachBatch`` writers whose replays overwrite
their own batch (see ``upserts.BatchLog``).

Use ``trigger={"availableNow": True}`` to drain what has landed and stop, or
a processing-time trigger to keep running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitchlake.functions.names import sanitize_column_names
from pitchlake.functions.text import day_first_date, lenient_int, season_of
from pitchlake.operators import feed, goals, league, standings
from pitchlake.plans.versioned import VersionedTable
from pitchlake.sources.files import AVRO
from pitchlake.streaming.upserts import BatchLog

# Column names of the landed match feed, in file order.
FEED_COLUMNS = (
    "div", "match_date", "home_team", "away_team", "fthg", "ftag", "ftr", "hthg", "htag", "htr",
    "referee", "home_shots", "away_shots", "home_yellows", "away_yellows", "home_reds", "away_reds",
    "b365h", "b365d", "b365a", "bwh", "bwd", "bwa", "iwh", "iwd", "iwa", "lbh", "lbd", "lba",
    "psh", "psd", "psa", "whh", "whd", "wha", "vch", "vcd", "vca", "bb1x2", "bbmxh", "bbavh",
    "bbmxd", "bbavd", "bbmxa", "bbava", "bbou", "bbmx_over_2_5", "bbav_over_2_5",
    "bbmx_under_2_5", "bbav_under_2_5", "source_file", "received_at",
)


def landed_text_schema(columns=FEED_COLUMNS) -> T.StructType:
    """The declared all-text schema of landing CSV files."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# Ingest ---------------------------------------------------------------------------

def ingest_landing_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    schema: T.StructType | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    multi_line: bool = False,
) -> StreamingQuery:
    """Append new landing CSV files, names made legal and year added, to raw Avro by year.

    Files whose header differs from the declared schema fail the query
    instead of being read by position, and so do line breaks inside quoted values
    unless ``multi_line`` is set. The file sink commits each batch
    atomically in its metadata log, which readers of ``out`` honour.
    """
    reader = (
        spark.readStream.format("csv")
        .schema(schema or landed_text_schema())
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("mode", "FAILFAST")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(landing)
    raw = raw.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns])
    rows = goals.with_match_year(sanitize_column_names(raw))
    writer = rows.writeStream.format(AVRO).outputMode("append").partitionBy(goals.YEAR).option("path", out)
    return _start(writer, checkpoint, trigger)


# Running goal totals ------------------------------------------------------------

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField(goals.YEAR, T.IntegerType()),
        T.StructField("home_goals", T.LongType()),
        T.StructField("away_goals", T.LongType()),
        T.StructField("has_home", T.BooleanType()),
        T.StructField("has_away", T.BooleanType()),
    ]
)


TOTALS_KEY = ("team", goals.YEAR)


def team_goal_totals_stream(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running home and away goal sums per club and year, upserted after every batch.

    The sums are Spark streaming state; each batch emits the keys it changed
    with their new full values, which replace the previous rows.
    """
    sides = goals.side_goals(goals.with_match_year(source))
    is_home = F.col("side") == "home"
    state = sides.groupBy("team", goals.YEAR).agg(
        F.sum(F.when(is_home, F.col("goals"))).cast("long").alias("home_goals"),
        F.sum(F.when(~is_home, F.col("goals"))).cast("long").alias("away_goals"),
        F.max(is_home).alias("has_home"),
        F.max(~is_home).alias("has_away"),
    )
    log = BatchLog(source.sparkSession, out, TOTALS_SCHEMA, key=TOTALS_KEY)
    writer = state.writeStream.outputMode("update").foreachBatch(lambda df, b: log.write(df, b))
    return _start(writer, checkpoint, trigger)


def read_team_goal_totals(spark: SparkSession, out: str) -> DataFrame:
    """Current totals: clubs with both a home and an away side in a year."""
    current = BatchLog(spark, out, TOTALS_SCHEMA, key=TOTALS_KEY).current()
    return current.where(F.col("has_home") & F.col("has_away")).select(
        "team", goals.YEAR, (F.col("home_goals") + F.col("away_goals")).alias("total_goals")
    )


# First arrival per fixture ----------------------------------------------------------

def _first_arrivals(spark: SparkSession, out: str, schema: T.StructType) -> BatchLog:
    fields = [*schema.fields, T.StructField(goals.YEAR, T.IntegerType())]
    return BatchLog(spark, out, T.StructType(fields), extra_partitions=[goals.YEAR])


def earliest_lines(lines: DataFrame) -> DataFrame:
    """The line of each fixture that arrived first; ties go by ``source_file``, then by the other columns in table order.

    Lines without a whole fixture key are left out. Rows are ranked and not
    aggregated, as the smallest of whole lines would be kept in sorted aggregates.
    """
    key, order = list(feed.FIXTURE_KEY), ["received_at", "source_file"]
    rest = [c for c in lines.columns if c not in key and c not in order]
    by_arrival = Window.partitionBy(*key).orderBy(*order, *rest)
    known = lines.where(" AND ".join(f"{c} IS NOT NULL" for c in key))
    return known.withColumn("arrival_rank", F.row_number().over(by_arrival)).where("arrival_rank = 1").drop("arrival_rank")


def dedupe_stream(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each fixture once, from its earliest-arriving line, and never again.

    Within a batch the line with the smallest ``received_at`` is chosen, then by
    ``source_file`` and by the other columns in table order. It is logged unless an earlier
    batch logged its fixture, so a repeat or resend is dropped however late it
    comes, also after a restart. The log is partitioned by the year of the match,
    and a batch reads the years that it holds.
    """
    log = _first_arrivals(source.sparkSession, out, source.schema)
    key = list(feed.FIXTURE_KEY)

    def keep_new(batch: DataFrame, batch_id: int) -> None:
        dated = goals.with_match_year(batch)
        # The batch is read twice: its years are few, and whole lines take more memory than a cache should.
        years = [row[0] for row in dated.select(goals.YEAR).distinct().collect()]
        seen = log.read().where(F.col("batch_id") < batch_id)
        seen = seen.where(F.coalesce(goals.YEAR, F.lit(0)).isin([year or 0 for year in years])).select(*key)
        log.write(goals.with_match_year(earliest_lines(batch)).join(seen, key, "left_anti"), batch_id)

    return _start(source.writeStream.foreachBatch(keep_new), checkpoint, trigger)


def read_first_arrivals(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The lines that ``dedupe_stream`` has kept; ``schema`` is that of its source."""
    return _first_arrivals(spark, out, schema).read().select(*schema.names)


# Corrections -----------------------------------------------------------------------

WINNER_SCHEMA = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("issued_at", T.TimestampNTZType()),
        T.StructField("correction_id", T.LongType()),
        T.StructField("new_position", T.StringType()),
    ]
)


def corrections_upsert_stream(
    corrections: DataFrame,
    base_standings: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Apply streamed corrections to the standings, latest correction per cell winning.

    Each batch logs its valid winners per cell and its rejects; the current
    winner of a cell is the greatest logged one by (issued_at, correction_id),
    so neither arrival order, repeats nor replays change the outcome. After
    each batch the corrected standings are written as a new table version.
    """
    spark = corrections.sparkSession
    winners = BatchLog(
        spark, f"{out}/winners", WINNER_SCHEMA, key=["team", "year"], order=["issued_at", "correction_id"]
    )
    rejected_schema = T.StructType(corrections.schema.fields + [T.StructField("rejection", T.StringType())])
    rejects = BatchLog(spark, f"{out}/rejected", rejected_schema)
    table = VersionedTable(spark, f"{out}/table")

    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = standings.check_corrections(batch, base_standings)
        rejects.write(checked.where(F.col("rejection").isNotNull()), batch_id)
        valid = checked.where(F.col("rejection").isNull()).drop("rejection")
        winners.write(standings.winning_corrections(valid), batch_id)
        current = winners.current()
        table.overwrite(standings.apply_cells(base_standings, current), f"CORRECT batch {batch_id}")

    writer = corrections.writeStream.foreachBatch(apply)
    return _start(writer, checkpoint, trigger)


def read_corrected_standings(spark: SparkSession, out: str) -> DataFrame:
    return VersionedTable(spark, f"{out}/table").read()


# Arrivals per hour ------------------------------------------------------------------

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("div", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("lines", T.LongType()),
    ]
)


def arrivals_per_hour_stream(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                             watermark: str = "1 hour") -> StreamingQuery:
    """Lines per league and hourly arrival window, by ``received_at``.

    The watermark lets Spark drop the state of closed windows; the feed
    arrives in time order, so no line falls behind it. Event time is the
    arrival time read in the session time zone, so windows are clock hours
    for any zone whose offset is whole hours.
    """
    counts = (
        source.withColumn("arrived", F.col("received_at").cast("timestamp"))
        .withWatermark("arrived", watermark)
        .groupBy("div", F.window("arrived", "1 hour"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "div",
            F.col("window.start").cast("timestamp_ntz").alias("window_start"),
            F.col("window.end").cast("timestamp_ntz").alias("window_end"),
            "lines",
        )
    )
    log = BatchLog(source.sparkSession, out, COUNT_SCHEMA, key=["div", "window_start"])
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, b: log.write(df, b))
    return _start(writer, checkpoint, trigger)


def read_arrivals_per_hour(spark: SparkSession, out: str) -> DataFrame:
    return BatchLog(spark, out, COUNT_SCHEMA, key=["div", "window_start"]).current()


# Weekly goals by match date ---------------------------------------------------------

WEEKLY_SCHEMA = T.StructType(
    [
        T.StructField("div", T.StringType()),
        T.StructField("week_start", T.TimestampNTZType()),
        T.StructField("week_end", T.TimestampNTZType()),
        T.StructField("matches", T.LongType()),
        T.StructField("goals", T.LongType()),
    ]
)


def weekly_goals_stream(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                        watermark: str = "21 days") -> StreamingQuery:
    """Matches and goals per league and week of play (Monday to Monday).

    Event time is the match day. Lines landing later than ``watermark``
    after the latest match day seen are dropped, and their weeks' state is
    released, which bounds state for an endless feed.

    A line that lands before its match day has a wrong date. It is left out, as
    one mistyped year would move the watermark past all later lines;
    ``future_dated_lines_stream`` keeps such lines.
    """
    day = day_first_date("match_date")
    rows = source.where(day <= F.to_date("received_at")).select(
        "div",
        day.cast("timestamp").alias("played"),
        (lenient_int("fthg").cast("long") + lenient_int("ftag")).alias("goals"),
    )
    weekly = (
        rows.withWatermark("played", watermark)
        .groupBy("div", F.window("played", "7 days", startTime="4 days"))
        .agg(F.count(F.lit(1)).alias("matches"), F.sum("goals").cast("long").alias("goals"))
        .select(
            "div",
            F.col("window.start").cast("timestamp_ntz").alias("week_start"),
            F.col("window.end").cast("timestamp_ntz").alias("week_end"),
            "matches",
            "goals",
        )
    )
    log = BatchLog(source.sparkSession, out, WEEKLY_SCHEMA, key=["div", "week_start"])
    writer = weekly.writeStream.outputMode("update").foreachBatch(lambda df, b: log.write(df, b))
    return _start(writer, checkpoint, trigger)


def future_dated_lines_stream(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append lines that landed before their own match day to a Parquet table, for correction."""
    wrong = source.where(day_first_date("match_date") > F.to_date("received_at"))
    return _start(wrong.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint, trigger)


def read_weekly_goals(spark: SparkSession, out: str) -> DataFrame:
    return BatchLog(spark, out, WEEKLY_SCHEMA, key=["div", "week_start"]).current()


# Validation with quarantine -----------------------------------------------------------

VALIDATED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("match_date", T.DateType()),
        T.StructField("home_goals", T.IntegerType()),
        T.StructField("away_goals", T.IntegerType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("reasons", T.StringType()),
    ]
)


def validate_stream(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append valid lines to a typed table and rejects, with reasons, to a quarantine."""
    spark = source.sparkSession
    typed = BatchLog(spark, f"{out}/valid", VALIDATED_SCHEMA)
    quarantine = BatchLog(spark, f"{out}/quarantine", VALIDATED_SCHEMA)

    def split(batch: DataFrame, batch_id: int) -> None:
        checked = feed.validate_match_rows(batch).persist()
        typed.write(checked.where(F.col("valid")), batch_id)
        quarantine.write(checked.where(~F.col("valid")), batch_id)
        checked.unpersist()

    # Spark reads every column that a batch has, so it gets those that are checked or kept.
    return _start(source.select(*feed.CHECKED_COLUMNS).writeStream.foreachBatch(split), checkpoint, trigger)


def read_validated(spark: SparkSession, out: str) -> DataFrame:
    cols = [f.name for f in VALIDATED_SCHEMA.fields]
    typed = BatchLog(spark, f"{out}/valid", VALIDATED_SCHEMA).read().select(*cols)
    quarantine = BatchLog(spark, f"{out}/quarantine", VALIDATED_SCHEMA).read().select(*cols)
    return typed.unionByName(quarantine)


# League tables --------------------------------------------------------------------------


TABLE_SCHEMA = T.StructType(
    [
        T.StructField("div", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("played", T.LongType()),
        T.StructField("won", T.LongType()),
        T.StructField("drawn", T.LongType()),
        T.StructField("lost", T.LongType()),
        T.StructField("goals_for", T.LongType()),
        T.StructField("goals_against", T.LongType()),
        T.StructField("points", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ]
)


def league_table_stream(source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """League tables kept current as fixtures stream in; resends replace earlier deliveries.

    Each batch logs its clean deliveries per fixture (partitioned by season);
    a fixture's current delivery is the greatest logged one by the clean
    fixture rule, so replays and ties across batches resolve the same way.
    The tables of the league seasons a batch touched are recomputed from the
    current fixtures of those seasons and replace their previous rows.
    Invitational matches have no table and are not logged. The log keeps the columns
    that decide which delivery is current.
    """
    spark = source.sparkSession
    source = source.select(*feed.fixture_columns(source.columns))
    fixture_cols = list(source.columns)
    deliveries = BatchLog(
        spark,
        f"{out}/fixtures",
        T.StructType(source.schema.fields + [T.StructField("season", T.IntegerType())]),
        key=feed.FIXTURE_KEY,
        order=["received_at", "source_file"],
        extra_partitions=["season"],
    )
    tables = BatchLog(spark, f"{out}/tables", TABLE_SCHEMA, group=["div", "season"])

    def refresh(batch: DataFrame, batch_id: int) -> None:
        checked = feed.with_checks(batch).where(F.col("valid") & (F.col("div") != league.INVITATIONAL))
        clean = checked.select(*fixture_cols, season_of(F.col("match_day")).alias("season")).persist()
        deliveries.write(clean, batch_id)
        # A fixture key holds its league and date, so every delivery of a
        # fixture lies in one (div, season): the log is cut to the touched
        # league seasons before the latest delivery per fixture is taken.
        touched = clean.select("div", "season").distinct()
        seasons = [r["season"] for r in touched.select("season").distinct().collect()]
        if seasons:
            logged = (
                deliveries.read()
                .where(F.col("season").isin(seasons))
                .join(touched, ["div", "season"], "left_semi")
                .select(*fixture_cols)
            )
            tables.write(league.league_table_by_season(feed.clean_fixtures(logged)), batch_id)
        clean.unpersist()

    return _start(source.writeStream.foreachBatch(refresh), checkpoint, trigger)


def read_league_tables(spark: SparkSession, out: str) -> DataFrame:
    """Current league tables: for each league season, the rows of its latest refresh."""
    return BatchLog(spark, f"{out}/tables", TABLE_SCHEMA, group=["div", "season"]).current().select(*TABLE_SCHEMA.names)

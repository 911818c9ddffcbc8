"""Streaming jobs over how the feed is delivered: resent results and bursts of lines.

Like those in ``feeds``, each starts a query on a checkpoint and returns it, and
goes on where it left off when it is started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitchlake.operators.feed import FIXTURE_KEY
from pitchlake.streaming.feeds import _start
from pitchlake.streaming.upserts import BATCH, BatchLog

PAIR_SCHEMA = (
    "div string, match_date string, home_team string, away_team string, delivered_at timestamp_ntz, "
    "resent_at timestamp_ntz, old_fthg string, old_ftag string, new_fthg string, new_ftag string"
)


def resend_pairs_stream(
    deliveries: DataFrame,
    resends: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_days: int = 90,
    lateness: str = "2 hours",
) -> StreamingQuery:
    """Append each resent line with every delivery that it follows by ``max_days`` at most.

    Both streams come in order of ``received_at``, give or take ``lateness``, but
    one may be far ahead of the other. A line pairs with those that have the same
    fixture columns, none of them null. Spark keeps a delivery until no resend can
    follow it in time, and a resend until the deliveries have caught up with it.
    """
    key = list(FIXTURE_KEY)

    def side(lines: DataFrame, name: str, version: str) -> DataFrame:
        known = lines.where(" AND ".join(f"{c} IS NOT NULL" for c in key))
        return known.select(
            *[F.col(c).alias(f"{name}_{c}") for c in key],
            F.col("received_at").alias(f"{name}_at"),
            F.col("received_at").cast("timestamp").alias(f"{name}_time"),
            F.col("fthg").alias(f"{version}_fthg"),
            F.col("ftag").alias(f"{version}_ftag"),
        ).withWatermark(f"{name}_time", lateness)

    same = " AND ".join(f"delivered_{c} = resent_{c}" for c in key)
    # Clock changes can shift times of day by an hour. The looser bounds on the
    # times tell Spark what to forget, and those on the stored values decide.
    near = f"""resent_time >= delivered_time - INTERVAL 2 HOURS
        AND resent_time <= delivered_time + INTERVAL {24 * max_days + 2} HOURS
        AND resent_at > delivered_at AND resent_at <= delivered_at + INTERVAL {max_days} DAYS"""
    pairs = side(deliveries, "delivered", "old").join(side(resends, "resent", "new"), F.expr(f"{same} AND {near}"))
    rows = pairs.select(
        *[F.col(f"delivered_{c}").alias(c) for c in key],
        *["delivered_at", "resent_at", "old_fthg", "old_ftag", "new_fthg", "new_ftag"],
    )
    return _start(rows.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint, trigger)


def read_resend_pairs(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(PAIR_SCHEMA).parquet(out)


BURST_SCHEMA = T.StructType(
    [
        T.StructField("div", T.StringType()),
        T.StructField("first_received_at", T.TimestampNTZType()),
        T.StructField("last_received_at", T.TimestampNTZType()),
        T.StructField("lines", T.LongType()),
    ]
)


def _joined_bursts(gap_hours: int):
    """A function that joins the bursts of a league that are at most ``gap_hours`` apart."""
    by_start = Window.partitionBy("div").orderBy("first_received_at", "last_received_at")

    def join(bursts: DataFrame) -> DataFrame:
        earlier = F.max("last_received_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
        starts = earlier.isNull() | (F.col("first_received_at") > earlier + F.expr(f"INTERVAL {gap_hours} HOURS"))
        numbered = bursts.withColumn("starts", starts.cast("int"))
        numbered = numbered.withColumn("burst", F.sum("starts").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        return numbered.groupBy("div", "burst").agg(
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
            F.sum("lines").alias("lines"),
            F.max(BATCH).alias(BATCH),
        ).drop("burst")

    return join


def _burst_log(spark: SparkSession, out: str, gap_hours: int) -> BatchLog:
    return BatchLog(spark, out, BURST_SCHEMA, combine=_joined_bursts(gap_hours))


def delivery_bursts_stream(
    source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, gap_hours: int = 24
) -> StreamingQuery:
    """Log each league's lines as bursts, parted by quiet spells of more than ``gap_hours``.

    Lines of one stretch of ``gap_hours`` are in one burst whatever lies between
    them, so each batch first counts them by such stretches. A batch logs its own
    bursts only, and those of several batches are joined when the log is read or
    merged. So the last burst is always there, and lines may come in any order.
    """
    log = _burst_log(source.sparkSession, out, gap_hours)
    hours = F.floor(F.unix_seconds(F.col("received_at").cast("timestamp")) / (3600 * gap_hours))

    def write(batch: DataFrame, batch_id: int) -> None:
        stretches = batch.groupBy("div", hours.alias("stretch")).agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.count("*").alias("lines"),
            F.lit(batch_id).cast("long").alias(BATCH),
        )
        log.write(_joined_bursts(gap_hours)(stretches), batch_id)

    # Spark reads every column that a batch has, also those that its function leaves out.
    return _start(source.select("div", "received_at").writeStream.foreachBatch(write), checkpoint, trigger)


def read_delivery_bursts(spark: SparkSession, out: str, gap_hours: int = 24) -> DataFrame:
    """``div, first_received_at, last_received_at, lines``: a row per burst, for the stream's ``gap_hours``."""
    return _burst_log(spark, out, gap_hours).current()

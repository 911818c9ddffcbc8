"""Idempotent micro-batch sinks: keyed tables kept as logs of per-batch rows.

A ``foreachBatch`` function writes its batch's rows to the partition
``batch_id=<n>`` of a Parquet log with dynamic partition overwrite. A batch
replayed after a failure rewrites exactly its own partition, so the log holds
each batch once however often it ran. The table's current content is the log
merged on read (``current``): an ordinary aggregate, combined on the map side.

Every so many batches the current content is written as a new version of a
merged table beside the log, partitioned like it. Reads then start from that
version and add the batches after it, so they cost the table and not the stream's
whole history. What the two last merges stand for is removed, if this run wrote it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.functions.text import col
from pitchlake.plans.versioned import VersionedTable, delete_folders

BATCH = "batch_id"
# Batches between two merges of a keyed log.
MERGE_EVERY = 20


class BatchLog:
    """A Parquet folder of rows written by micro-batches, one partition per batch.

    ``key`` makes it a table with one row per key: the row of the highest batch
    or, with ``order``, the greatest row by those columns and then the others, so
    that replacement does not depend on arrival order. ``group`` makes it a table
    whose groups are replaced whole by the highest batch that wrote them. ``combine``
    makes fewer rows of those of several batches, in a way of its own; it keeps the
    highest ``batch_id``. With none of them every row stays.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
        group: Sequence[str] = (),
        extra_partitions: Sequence[str] = (),
        merge_every: int = MERGE_EVERY,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key, self.order, self.group = list(key), list(order), list(group)
        self.combine = combine
        self.can_merge = bool(key or group or combine)
        self.partitions = list(extra_partitions) + [BATCH]
        self._written: set[int] = set()
        self.merge_every = merge_every
        self.merged = VersionedTable(spark, f"{self.root}-merged")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace this batch's rows (and only them) with ``df``."""
        (
            df.select(*[col(f.name) for f in self.schema.fields])
            .withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partitions)
            .parquet(self.root)
        )
        self._written.add(batch_id)
        if self.can_merge and (batch_id + 1) % self.merge_every == 0:
            last = self._last_merge()[1]
            if last < batch_id:
                self.merged.overwrite(self._current(self.read()), f"{BATCH}={batch_id}", self.partitions[:-1])
                self._forget(last)

    def _forget(self, batch_id: int) -> None:
        """Remove merged tables before the last two, and the batches up to ``batch_id``, which both of those hold."""
        self.merged.keep_last(2)
        old = {b for b in self._written if b <= batch_id}
        for b in old:
            delete_folders(self.spark, "/".join([self.root, *["*"] * (len(self.partitions) - 1), f"{BATCH}={b}"]))
        self._written -= old

    def _last_merge(self) -> tuple[int | None, int]:
        """Version of the last merge and the batch up to which it goes; None and -1 before the first."""
        last = self.merged.history().agg(F.max(F.struct("version", "operation")).alias("m")).first()["m"]
        return (None, -1) if last is None else (last["version"], int(last["operation"].partition("=")[2]))

    def read(self) -> DataFrame:
        """Rows of the last merge and of all batches after it, with their ``batch_id``.

        Empty before the first batch.
        """
        names = [f.name for f in self.schema.fields]
        full = T.StructType(
            [f for f in self.schema.fields if f.name not in self.partitions]
            + [f for f in self.schema.fields if f.name in self.partitions and f.name != BATCH]
            + [T.StructField(BATCH, T.LongType())]
        )
        try:
            log = self.spark.read.schema(full).parquet(self.root).select(*map(col, names), BATCH)
        except Exception as e:  # nothing written yet
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return self.spark.createDataFrame([], full).select(*map(col, names), BATCH)
            raise
        if not self.can_merge:
            return log
        version, batch = self._last_merge()
        if version is None:
            return log
        merged = self.spark.read.schema(full).parquet(self.merged.snapshot_path(version))
        return merged.select(*map(col, names), BATCH).unionByName(log.where(F.col(BATCH) > batch))

    def current(self) -> DataFrame:
        """The table's rows as of the last batch."""
        return self._current(self.read()).drop(BATCH)

    def _current(self, rows: DataFrame) -> DataFrame:
        if self.combine:
            return self.combine(rows).select(*[col(f.name) for f in self.schema.fields], BATCH)
        if self.group:
            last = rows.groupBy(*self.group).agg(F.max(BATCH).alias("last_batch"))
            return rows.join(last, self.group).where(F.col(BATCH) == F.col("last_batch")).drop("last_batch")
        if not self.key:
            return rows
        order = self.order or [BATCH]
        rest = [f.name for f in self.schema.fields if f.name not in self.key and f.name not in order]
        ranked = [*order, *rest, *([BATCH] if self.order else [])]
        best = rows.groupBy(*map(col, self.key)).agg(F.max(F.struct(*map(col, ranked))).alias("r"))
        values = {c: F.col("r")[c] for c in ranked} | {k: col(k) for k in self.key}
        return best.select(*[values[f.name].alias(f.name) for f in self.schema.fields], values[BATCH].alias(BATCH))

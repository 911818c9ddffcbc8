"""Mutable tables as successive Parquet snapshots.

A table folder holds one snapshot folder per version, ``v=<n>``, and a commit
table ``_commits`` with one row per finished version. A write goes to a new
snapshot folder and is committed only after Spark finished it, so:

* a reader that resolved version ``n`` keeps reading ``v=<n>`` while a newer
  version is written;
* a failed write leaves no commit row, and the previous version stays current;
* no job ever overwrites the folder it reads, so an update cannot lose rows.

This assumes one writer per table at a time and gives no transactions
between tables. Each commit row is one tiny append; the commit table is read
to find the current version.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.functions.text import col

COMMITS = "_commits"
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("operation", T.StringType(), True),
        T.StructField("committed_at", T.TimestampNTZType(), False),
    ]
)


class VersionedTable:
    """A table addressed by its folder, read and replaced as whole versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[int] = set()

    def _commit_path(self) -> str:
        return f"{self.root}/{COMMITS}"

    def history(self) -> DataFrame:
        """Commit rows: version, operation, committed_at (empty for a new table)."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commit_path())
        except Exception as e:  # a table without commits has no commit folder yet
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def current_version(self) -> int | None:
        """The highest committed version, or None for a table never written."""
        row = self.history().agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def snapshot_path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of ``version`` (default: the current one)."""
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"table {self.root} has no committed version")
        return self.spark.read.parquet(self.snapshot_path(v))

    def overwrite(self, df: DataFrame, operation: str = "WRITE", partition_by: Sequence[str] = ()) -> int:
        """Replace the table's rows with ``df`` as a new version; returns its number."""
        current = self.current_version()
        version = 0 if current is None else current + 1
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.snapshot_path(version))
        commit = self.spark.createDataFrame(
            [(version, operation, _dt.datetime.now())], COMMIT_SCHEMA
        )
        commit.coalesce(1).write.mode("append").parquet(self._commit_path())
        self._written.add(version)
        return version

    def update_where(self, condition: str, assignments: Mapping[str, str]) -> int:
        """Set columns to SQL expressions where ``condition`` holds, as a new version.

        All right-hand sides and the condition see the old row; a NULL
        condition changes nothing; results are cast to the column's type.
        Unknown columns are rejected before anything is written.
        """
        current = self.read()
        return self.overwrite(update_where(current, condition, assignments), "UPDATE")

    def expired_versions(self, retention_hours: float, now: _dt.datetime | None = None) -> DataFrame:
        """Versions superseded at least ``retention_hours`` ago (never the current one)."""
        now = now or _dt.datetime.now()
        cut = now - _dt.timedelta(hours=retention_hours)
        h = self.history().alias("h")
        nxt = self.history().select(
            (F.col("version") - 1).alias("version"), F.col("committed_at").alias("superseded_at")
        )
        return (
            h.join(nxt, "version", "inner")
            .where(F.col("superseded_at") <= F.lit(cut))
            .select("version", "superseded_at", F.concat(F.lit(self.root + "/v="), F.col("version").cast("string")).alias("path"))
        )

    def expire(self, retention_hours: float, now: _dt.datetime | None = None, delete: bool = False) -> list[int]:
        """List expired versions; with ``delete``, remove those this object wrote itself.

        Versions written by other runs are only listed: their removal is left
        to the storage owner's own tools.
        """
        versions = [int(r["version"]) for r in self.expired_versions(retention_hours, now).collect()]
        if delete:
            self._delete(versions)
        return versions

    def keep_last(self, versions: int) -> None:
        """Remove what this object wrote itself before the last ``versions`` versions."""
        current = self.current_version()
        self._delete([v for v in sorted(self._written) if v <= current - versions])

    def erase(self, column: str, found: Column) -> list[str]:
        """Set ``column`` to null on the rows where ``found`` is true, and keep no older version that shows them.

        Returns the folders under the table that other runs wrote and that may
        still hold such rows, left-over ones of stopped writes included. Their
        removal is left to the storage owner's own tools. Run again after a stop.
        """
        rows = self.read()
        hit = F.coalesce(found, F.lit(False))
        if not rows.where(hit).isEmpty():
            self.overwrite(rows.withColumn(column, F.when(~hit, col(column))), "ERASE")
        current = self.current_version()
        self._delete([v for v in self._written if v != current])
        rest = folders(self.spark, f"{self.root}/v=*")
        return [path for path in rest if not path.endswith(f"/v={current}")]

    def _delete(self, versions: Sequence[int]) -> None:
        for v in self._written.intersection(versions):
            delete_folders(self.spark, self.snapshot_path(v))
        self._written.difference_update(versions)


def _matching(spark: SparkSession, pattern: str) -> tuple:
    """The file system of a path or glob, and what it has there."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files, [found.getPath() for found in files.globStatus(hadoop) or []]


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that a path or glob names."""
    return sorted(path.toString() for path in _matching(spark, pattern)[1])


def delete_folders(spark: SparkSession, pattern: str) -> None:
    """Remove the folders that a path or glob names. Only for folders that the caller made in this run."""
    files, found = _matching(spark, pattern)
    for path in found:
        files.delete(path, True)


def changed_rows(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``change``, ``copies`` and all columns of the rows that two versions hold in different numbers.

    A row is ``added`` if ``later`` has more copies of it, else ``removed``. Nulls
    are equal. An updated row shows in its old and in its new form.
    """
    signed = earlier.withColumn("copies", F.lit(-1)).unionByName(later.withColumn("copies", F.lit(1)))
    counts = signed.groupBy(*map(col, earlier.columns)).agg(F.sum("copies").alias("copies")).where("copies <> 0")
    change = F.when(F.col("copies") > 0, "added").otherwise("removed")
    return counts.select(change.alias("change"), F.abs("copies").alias("copies"), *map(col, earlier.columns))


def update_where(df: DataFrame, condition: str, assignments: Mapping[str, str]) -> DataFrame:
    """``df`` with ``assignments`` (column -> SQL expression) applied where ``condition`` is true."""
    unknown = [c for c in assignments if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns {unknown}")
    types = dict(df.dtypes)
    hit = F.coalesce(F.expr(condition), F.lit(False))
    new = {
        c: F.when(hit, F.expr(e).cast(types[c])).otherwise(col(c)) for c, e in assignments.items()
    }
    return df.withColumns(new)

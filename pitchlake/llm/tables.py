"""Shared steps of the corpus operators: stored tables and running totals."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.plans.workspace import fresh_folder

FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a write's shuffle files as soon as the write has ended."""
    before = spark.conf.get(FREE_SHUFFLE_FILES, None)
    spark.conf.set(FREE_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLE_FILES)
        else:
            spark.conf.set(FREE_SHUFFLE_FILES, before)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Zstandard-compressed Parquet to the new folder ``path``."""
    with shuffle_files_freed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps read the table instead of recomputing it, so what they see
    stays the same when an executor is lost.
    """
    path = fresh_folder(df.sparkSession, label)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_running_totals(df: DataFrame, part: str, order: list[Column], totals: dict[str, str]) -> DataFrame:
    """Add exclusive prefix sums over the order (``part``, ``order``).

    ``totals`` maps a value column to the name of its prefix sum. The whole
    sum is added as ``all_<name>``. Sums run inside each part; one row per part
    carries what lies before it, so no task orders more than a part.
    """
    inside = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, 0)
    everywhere = Window.partitionBy()
    sums = df.groupBy(part).agg(*[F.sum(value).alias(value) for value in totals])
    sums = sums.select(
        part,
        *[(F.sum(value).over(before) - F.col(value)).alias(f"before_{name}") for value, name in totals.items()],
        *[F.sum(value).over(everywhere).alias(f"all_{name}") for value, name in totals.items()],
    )
    return (
        df.withColumns({name: F.sum(value).over(inside) - F.col(value) for value, name in totals.items()})
        .join(F.broadcast(sums), part)  # one row per part
        .withColumns({name: F.col(name) + F.col(f"before_{name}") for name in totals.values()})
        .drop(*[f"before_{name}" for name in totals.values()])
    )


# Rows of a few numbers that every executor may be sent at once, some tens of megabytes.
SMALL_ROWS = 500_000


def sent_if_small(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast if it has few rows; a larger one is shuffled for its join.

    ``table`` must be stored, so that counting it is cheap.
    """
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table

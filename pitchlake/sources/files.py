"""Readers and writers for the lake's zones: landing CSV, raw Avro, prepared Parquet.

Every writer replaces its whole target folder (static partition overwrite,
set per write so the caller's session settings are untouched). No writer ever
targets a folder its own input is read from: that would delete the input
before the job reads it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's built-in Avro source; the short name ``avro`` is only registered when
# the module is deployed as a package, the class name always resolves.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
# Directories that a task of a partitioned write keeps open before it sorts.
OPEN_DIRECTORIES = 32


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_csv_text(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Landing CSV files with a header, every value as text.

    Columns are named by the header. With ``enforceSchema`` off Spark checks
    each file's header against the schema, so a file with other or reordered
    columns fails instead of being read by position. Empty fields and quoted
    empty strings both read as NULL. Values keep their spaces, quotes and
    commas; quotes inside quoted values are doubled, as in RFC 4180.

    Large files are split between tasks. Set ``multi_line`` if quoted values hold
    line breaks; each file is then read by one task. Without it such a value is
    an error.
    """
    reader = (
        spark.read.format("csv")
        .option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.select(*[F.nullif(F.col(f"`{n}`"), F.lit("")).alias(n) for n in df.columns])


def read_avro(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """An Avro folder; directory partitions become columns (placed last)."""
    reader = spark.read.format(AVRO)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_avro(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace ``path`` with ``df`` as Avro, one directory per partition value."""
    writer = df.write.format(AVRO).mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_parquet_compact(df: DataFrame, path: str, max_files: int | None = None) -> None:
    """Replace ``path`` with ``df`` as Parquet in at most ``max_files`` files.

    ``coalesce`` narrows the last stage without a shuffle; use it on results
    that are small next to their inputs. The default is the session's default
    parallelism. An empty result still writes one file, so the folder reads
    back with its schema.
    """
    n = max_files or df.sparkSession.sparkContext.defaultParallelism
    (
        df.coalesce(max(1, n))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .parquet(path)
    )


@contextmanager
def directories_open_at_once(spark: SparkSession, most: int) -> Iterator[None]:
    """Let a task write to fewer than ``most`` directories at once, and sort its rows only if it has more."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, most)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_parquet_partitioned(df: DataFrame, path: str, key: str, tasks: int = 4) -> None:
    """Deal rows evenly to ``tasks`` shares whatever their key, then write one directory per key.

    A share has at most one file per key value, so a directory holds at most
    ``tasks`` files. Spark tasks each write some keys of a share, and large tables
    get more of them. They keep a file open per key, as sorting by key would hold a
    large key's whole share in memory.
    """
    dealt = df.withColumn("_share", F.pmod(F.monotonically_increasing_id(), F.lit(tasks)))
    writers = max(tasks, 4 * df.rdd.getNumPartitions())
    with directories_open_at_once(df.sparkSession, OPEN_DIRECTORIES):
        (
            dealt.repartition(writers, F.col(key), F.col("_share"))
            .drop("_share")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(key)
            .parquet(path)
        )


def read_partitioned_parquet(
    spark: SparkSession, path: str, key: str, key_type: str = "string"
) -> DataFrame:
    """A key-partitioned Parquet folder with the key recovered from directory names.

    The key's type is fixed instead of inferred, so a league code such as
    ``0001`` stays text.
    """
    data_schema = spark.read.parquet(path).schema
    fields = [f for f in data_schema.fields if f.name != key]
    schema = T.StructType(fields + [T.StructField(key, T._parse_datatype_string(key_type), True)])
    return spark.read.schema(schema).parquet(path)


def partition_profile(df: DataFrame, key: str) -> DataFrame:
    """Skew report of a partitioned file table: rows and data files per key value.

    ``df`` must be a file scan; only files that hold at least one row are
    counted, read from each row's ``_metadata.file_path``.
    """
    return df.groupBy(F.col(key)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
    )

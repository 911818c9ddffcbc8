"""Land CSV files whose columns differ from file to file as one raw table.

Spark reads CSV files by position, with one list of columns for all. Here files
are grouped by their header line, each group is read with its own columns, and
the groups are united by column name.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.functions.names import sanitize_column_names
from pitchlake.functions.text import col
from pitchlake.sources.files import read_avro, read_csv_text, write_avro


def files_by_header(spark: SparkSession, landing: str) -> dict[tuple[str, ...], list[str]]:
    """The landing files of each header: their column names and paths.

    A header is a file's first line that isn't blank. Spark finds it on the
    executors; the driver gets one line a file. A header that names a column
    twice, also with other case, is an error. Empty files are left out.
    """
    lines = (
        spark.read.text(landing)
        .select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at"))
        .where("file_block_start = 0 and trim(value) <> ''")
    )
    found: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for path, line in lines.groupBy("file_path").agg(F.min_by("value", "at")).collect():
        names = tuple(next(csv.reader([line.removeprefix("﻿")])))
        folded = [name.lower() for name in names]
        twice = sorted({name for name in names if folded.count(name.lower()) > 1})
        if twice:
            raise ValueError(f"{path} names columns twice: {', '.join(twice)}")
        found[names].append(path)
    return dict(found)


def ingest_by_name(
    spark: SparkSession, landing: str, out: str, missing_out: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Write all landing files as one raw Avro table at ``out``, and read it back.

    Values go to the column that their file's header names and stay as they are;
    empty fields, and columns that a file lacks, are null. The table has the
    given ``columns`` first and then any others that a header names, in order of
    name, so it doesn't depend on the order of files or columns.

    ``missing_out`` gets a Parquet table with the columns ``file`` and
    ``missing``: each column that a file lacks.
    """
    headers = files_by_header(spark, landing)
    named = {name for names in headers for name in names}
    every = [*columns, *sorted(named - set(columns))]
    parts, lacking = [], []
    for names, paths in sorted(headers.items()):
        schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
        rows = read_csv_text(spark, paths, schema)
        parts.append(rows.select(*[(col(n) if n in names else F.lit(None).cast("string")).alias(n) for n in every]))
        lacking += [(path, [n for n in every if n not in names]) for path in paths]
    report = spark.createDataFrame(lacking, "file string, missing array<string>")
    report.select("file", F.explode("missing").alias("missing")).write.mode("overwrite").parquet(missing_out)
    table = spark.createDataFrame([], T.StructType([T.StructField(n, T.StringType()) for n in every]))
    for part in parts:
        table = table.union(part)
    write_avro(sanitize_column_names(table), out)
    return read_avro(spark, out)

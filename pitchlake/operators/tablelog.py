"""Reports over the commit log and file listing of versioned tables.

The log has one row per action (``add``, ``remove``, ``commitInfo``,
``metaData``) of each commit of each table; the listing has one row per file
present on storage. Log paths are relative to the table folder and
percent-encoded, listing paths are absolute and decoded.

A file's whole life fits in one row: the version of its add and of its
remove (a removed file is never re-added). Liveness at any version is then a
comparison, and live-file counts per version are a running sum of +1/-1
events, with no join between versions.

Listed files are matched to their table by an equi-join on every ancestor
folder of the file, never by comparing each file with each table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOG_FOLDER = "_delta_log"


def decoded(path) -> F.Column:
    """Percent-decoding of a relative log path; ``+`` stays a plus sign."""
    return F.url_decode(F.regexp_replace(path, r"\+", "%2B"))


def file_lives(log: DataFrame) -> DataFrame:
    """One row per (table_path, path) of the log with its add and remove.

    Columns: ``table_path, path, add_version, remove_version, size_bytes,
    partition_values, deletion_timestamp, full_path`` (absolute, decoded).
    Repeated actions count once.
    """
    files = log.where(F.col("action").isin("add", "remove")).select(
        "table_path", "path", "action", "version", "size_bytes", "partition_values",
        "deletion_timestamp",
    ).distinct()
    is_add = F.col("action") == "add"
    lives = files.groupBy("table_path", "path").agg(
        F.min(F.when(is_add, F.col("version"))).alias("add_version"),
        F.min(F.when(~is_add, F.col("version"))).alias("remove_version"),
        F.min_by(F.when(is_add, F.col("size_bytes")), F.when(is_add, F.col("version"))).alias("size_bytes"),
        F.min_by(F.when(is_add, F.col("partition_values")), F.when(is_add, F.col("version")))
        .alias("partition_values"),
        F.max(F.when(~is_add, F.col("deletion_timestamp"))).alias("deletion_timestamp"),
    )
    return lives.withColumn(
        "full_path", F.concat(F.col("table_path"), F.lit("/"), decoded(F.col("path")))
    )


def live_at(lives: DataFrame, version) -> F.Column:
    """True when the file is part of the table at ``version``."""
    return (F.col("add_version") <= version) & (
        F.col("remove_version").isNull() | (F.col("remove_version") > version)
    )


def latest_versions(log: DataFrame) -> DataFrame:
    """``table_path, current_version, last_commit``: the highest version and its time."""
    return log.groupBy("table_path").agg(
        F.max("version").alias("current_version"), F.max("committed_at").alias("last_commit")
    )


def snapshot_files_at_version(log: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Files that make up each table at a version (default: its highest).

    ``versions`` has ``table_path, version``; a version the table lacks gives
    no rows for it.
    """
    if versions is None:
        chosen = latest_versions(log).select("table_path", F.col("current_version").alias("at"))
    else:
        present = log.select("table_path", "version").distinct()
        chosen = versions.join(present, ["table_path", "version"], "inner").select(
            "table_path", F.col("version").alias("at")
        )
    lives = file_lives(log).join(chosen, "table_path")
    return lives.where(live_at(lives, F.col("at"))).select(
        "table_path",
        "path",
        "size_bytes",
        "partition_values",
        F.col("add_version").alias("added_version"),
    )


def table_version_history(log: DataFrame) -> DataFrame:
    """One row per commit: time, operation, files and bytes added and removed, live files."""
    actions = log.distinct()
    is_add, is_remove = F.col("action") == "add", F.col("action") == "remove"
    commits = actions.groupBy("table_path", "version").agg(
        F.max("committed_at").alias("committed_at"),
        F.max(F.when(F.col("action") == "commitInfo", F.col("operation"))).alias("operation"),
        F.count(F.when(is_add, 1)).alias("files_added"),
        F.count(F.when(is_remove, 1)).alias("files_removed"),
        F.coalesce(F.sum(F.when(is_add, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes_added"),
        F.coalesce(F.sum(F.when(is_remove, F.col("size_bytes"))), F.lit(0)).cast("bigint")
        .alias("bytes_removed"),
    )
    lives = file_lives(log).where(F.col("add_version").isNotNull())
    events = lives.select(
        "table_path",
        F.array(
            F.struct(F.col("add_version").alias("version"), F.lit(1).alias("delta")),
            F.struct(
                F.col("remove_version").alias("version"),
                F.when(F.col("remove_version") >= F.col("add_version"), F.lit(-1)).otherwise(0).alias("delta"),
            ),
        ).alias("e"),
    ).select("table_path", F.inline("e")).where(F.col("version").isNotNull())
    deltas = events.groupBy("table_path", "version").agg(F.sum("delta").alias("delta"))
    running = Window.partitionBy("table_path").orderBy("version").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        commits.join(deltas, ["table_path", "version"], "left")
        .withColumn("live_files", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).cast("bigint"))
        .drop("delta")
    )


def restorable_versions(listing: DataFrame, log: DataFrame) -> DataFrame:
    """For every version of each table: its data files, and how many are no longer on storage.

    Returns ``table_path, version, files, missing_files, restorable``. Files are
    counted where they join and leave a table and summed up over its versions, so
    a file that stays for many versions isn't repeated for each.
    """
    listed = listing.select(F.col("path").alias("listed")).distinct()
    lives = file_lives(log).where("path is not null and add_version is not null")
    lives = lives.where("remove_version is null or remove_version > add_version")
    lives = lives.join(listed, F.col("full_path") == F.col("listed"), "left")
    missing = F.col("listed").isNull().cast("int")
    changes = F.array(
        F.struct(F.col("add_version").alias("version"), F.lit(1).alias("files"), missing.alias("missing")),
        F.struct(F.col("remove_version").alias("version"), F.lit(-1).alias("files"), (-missing).alias("missing")),
    )
    present = log.select("table_path", "version", F.lit(0).alias("files"), F.lit(0).alias("missing")).distinct()
    steps = lives.select("table_path", F.inline(changes)).where("version is not null").unionByName(present)
    steps = steps.groupBy("table_path", "version").agg(F.sum("files").alias("files"), F.sum("missing").alias("missing"))
    so_far = Window.partitionBy("table_path").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    sums = steps.select(
        "table_path", "version", F.sum("files").over(so_far).alias("files"), F.sum("missing").over(so_far).alias("missing_files")
    )
    return sums.withColumn("restorable", F.col("missing_files") == 0)


def _ancestors(path) -> F.Column:
    """Every proper ancestor folder of an absolute path, e.g. ``/a``, ``/a/b`` for ``/a/b/c``."""
    parts = F.split(path, "/")
    return F.transform(
        F.sequence(F.lit(2), F.size(parts) - 1),
        lambda n: F.array_join(F.slice(parts, 1, n), "/"),
    )


def listed_table_files(listing: DataFrame, log: DataFrame) -> DataFrame:
    """Listed data files with the table they belong to.

    A file belongs to the deepest table folder that begins its path. Files
    under the log folder and hidden files (name starting with ``.`` or ``_``)
    are left out.
    """
    tables = log.select(F.col("table_path").alias("folder")).distinct()
    candidates = listing.select("path", "size_bytes", "modified_at", F.explode(_ancestors(F.col("path"))).alias("folder"))
    matched = candidates.join(tables, "folder", "inner")
    owned = matched.groupBy("path", "size_bytes", "modified_at").agg(
        F.max_by("folder", F.length("folder")).alias("table_path")
    )
    rel = F.expr("substring(path, length(table_path) + 2)")
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return owned.where(
        ~(rel.startswith(LOG_FOLDER + "/"))
        & ~name.startswith(".")
        & ~name.startswith("_")
    )


def classify_listed_files(listing: DataFrame, log: DataFrame) -> DataFrame:
    """Listed data files with ``class``: live, removed (in the log, not live) or orphan."""
    files = listed_table_files(listing, log)
    current = latest_versions(log)
    lives = file_lives(log).join(current, "table_path")
    known = lives.select(
        F.col("table_path").alias("log_table"),
        "full_path",
        live_at(lives, F.col("current_version")).alias("live"),
        F.col("remove_version"),
        F.col("deletion_timestamp"),
    )
    joined = files.join(
        known,
        (files["path"] == known["full_path"]) & (files["table_path"] == known["log_table"]),
        "left",
    )
    klass = (
        F.when(F.col("full_path").isNull(), F.lit("orphan"))
        .when(F.col("live"), F.lit("live"))
        .otherwise(F.lit("removed"))
    )
    return joined.join(current, "table_path").select(
        "table_path", "path", "size_bytes", "modified_at", klass.alias("class"),
        "remove_version", "deletion_timestamp", "last_commit",
    )


def orphan_files_report(listing: DataFrame, log: DataFrame) -> DataFrame:
    """Listed files of a table that no add or remove of that table mentions."""
    return (
        classify_listed_files(listing, log)
        .where(F.col("class") == "orphan")
        .select(
            "table_path",
            "path",
            "size_bytes",
            "modified_at",
            (F.col("modified_at") > F.col("last_commit")).alias("newer_than_last_commit"),
        )
    )


def table_storage_usage(listing: DataFrame, log: DataFrame) -> DataFrame:
    """Files and bytes per table and class (live, removed, orphan)."""
    return (
        classify_listed_files(listing, log)
        .groupBy("table_path", "class")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes"))
    )


def expire_stale_files(listing: DataFrame, log: DataFrame, now, retention_hours: float = 168) -> DataFrame:
    """Files a vacuum may delete: not live and older than the retention period.

    ``removed``: removed in the log at or before ``now - retention``;
    ``untracked``: never in the log and last modified at or before the cut.
    Live files, log files, hidden files and anything newer stay.
    """
    cut = F.lit(now).cast("timestamp_ntz") - F.make_dt_interval(secs=F.lit(float(retention_hours) * 3600))
    files = classify_listed_files(listing, log)
    reason = (
        F.when(
            (F.col("class") == "removed")
            & F.col("remove_version").isNotNull()
            & (F.col("deletion_timestamp") <= cut),
            F.lit("removed"),
        ).when((F.col("class") == "orphan") & (F.col("modified_at") <= cut), F.lit("untracked"))
    )
    return files.select("table_path", "path", "size_bytes", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )

"""Approximate summaries of the raw feed: distinct counts, quantiles, heavy hitters, samples.

Each runs as a mergeable sketch inside Spark's aggregation: partial sketches
are built per task and merged after the shuffle, so memory per task is the
sketch size, independent of the number of rows or of how skewed a key is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.text import lenient_int

# Relative standard error of the HyperLogLog++ sketch behind the distinct counts.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most 1/QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_teams(matches: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct club names (home or away) per league; NULL league is a group."""
    names = matches.select(
        "div", F.explode(F.array(F.col("home_team"), F.col("away_team"))).alias("team")
    )
    return names.groupBy("div").agg(F.approx_count_distinct("team", rsd).alias("approx_teams"))


def approx_goal_quantiles(matches: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate median, 90th and 99th percentile of goals per line.

    A percentile beyond the 32-bit range is NULL.
    """
    goals = matches.select(
        "div", (lenient_int("fthg").cast("bigint") + lenient_int("ftag")).alias("goals")
    ).where(F.col("goals").isNotNull())
    q = F.percentile_approx("goals", [0.5, 0.9, 0.99], accuracy)
    return (
        goals.groupBy("div")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "div",
            "rows",
            F.col("q")[0].try_cast("int").alias("q50"),
            F.col("q")[1].try_cast("int").alias("q90"),
            F.col("q")[2].try_cast("int").alias("q99"),
        )
    )


def approx_frequent_home_teams(matches: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Home sides with more than ``share`` of all rows.

    Candidates come from Spark's frequent-items sketch at support
    ``share - slack``, which returns every item above that support (plus
    possibly some below) and never more than ``1 / support`` items. A second
    pass counts the rows exactly, per candidate and in total: rows are tagged
    with their candidate (through a broadcast of that bounded set) and
    aggregated. Estimates therefore carry no sketch error, and no listed name
    is at or below the threshold.
    """
    home = matches.select("home_team")
    candidates = home.where(F.col("home_team").isNotNull()).freqItems(
        ["home_team"], support=share - slack
    )
    names = candidates.select(F.explode("home_team_freqItems").alias("candidate"))
    tagged = home.join(F.broadcast(names), F.col("home_team") == F.col("candidate"), "left")
    counts = tagged.groupBy("candidate").agg(F.count(F.lit(1)).alias("estimated_rows"))
    # One row per candidate plus one for all other names: at most
    # 1 / support + 1 rows, so a window over all of them is safe.
    total = F.sum("estimated_rows").over(Window.partitionBy())
    return (
        counts.withColumn("total", total)
        .where(F.col("candidate").isNotNull() & (F.col("estimated_rows") > F.col("total") * share))
        .select(F.col("candidate").alias("home_team"), "estimated_rows")
    )


def stratified_sample(matches: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each row kept independently with probability ``fraction``, in every league.

    A row is kept if a hash of its file, its place there and ``seed`` is small
    enough. That keeps every stratum's size near ``n * fraction`` with no
    shuffle, and gives the same rows however the files are split into tasks.
    ``matches`` must be a file scan.
    """
    place = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"), F.lit(seed))
    return matches.where(F.pmod(place, F.lit(1 << 53)) < F.lit(int(fraction * (1 << 53))))

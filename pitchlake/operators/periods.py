"""How many different clubs played in any period, from small summaries of each day.

A summary is a HyperLogLog sketch of the day's club names. Sketches can be
united, and repeated names change nothing, so a day's summary can be extended by
any later load and a period's answer is the union of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.feed import with_checks
from pitchlake.plans.versioned import VersionedTable

# Binary logarithm of a sketch's registers: estimates are within 1% of the truth in two cases of three.
SKETCH_SIZE = 14

# A period as whole years, whole months of the other years and single days of the other months.
PIECES = """
flatten(transform(sequence(trunc(first_day, 'YEAR'), trunc(last_day, 'YEAR'), INTERVAL 1 YEAR), y ->
    if(y >= first_day AND add_months(y, 12) <= date_add(last_day, 1),
        array(struct('YEAR' AS unit, y AS start)),
        flatten(transform(
            sequence(greatest(y, trunc(first_day, 'MM')), least(add_months(y, 11), trunc(last_day, 'MM')), INTERVAL 1 MONTH),
            m -> if(m >= first_day AND add_months(m, 1) <= date_add(last_day, 1),
                array(struct('MM' AS unit, m AS start)),
                transform(sequence(greatest(m, first_day), least(last_day(m), last_day)),
                    d -> struct('DAY' AS unit, d AS start))))))))
"""


def club_sketches(matches: DataFrame) -> DataFrame:
    """``day`` and ``clubs``: a sketch of the clubs in the valid lines of each match day."""
    names = with_checks(matches).where("valid").select(
        F.col("match_day").alias("day"), F.explode(F.array("home_team", "away_team")).alias("club")
    )
    return names.groupBy("day").agg(F.hll_sketch_agg("club", SKETCH_SIZE).alias("clubs"))


def extend_summaries(summaries: VersionedTable, matches: DataFrame) -> None:
    """Add the lines of ``matches`` to the stored summaries of their days.

    Lines that were added before change nothing, so a stopped load can be repeated.
    """
    new = club_sketches(matches)
    if summaries.current_version() is not None:
        new = new.unionByName(summaries.read()).groupBy("day").agg(F.hll_union_agg("clubs").alias("clubs"))
    summaries.overwrite(new)


def clubs_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``first_day, last_day, approx_clubs`` for each period, both days included.

    A period is put together from whole years and months where it has them, so
    long ones take few unions. Summaries are united by year and month once.
    """
    wider = [summaries.select(F.lit("DAY").alias("unit"), F.col("day").alias("start"), "clubs")]
    for unit in ("MM", "YEAR"):
        grouped = summaries.groupBy(F.trunc("day", unit).alias("start")).agg(F.hll_union_agg("clubs").alias("clubs"))
        wider.append(grouped.select(F.lit(unit).alias("unit"), "start", "clubs"))
    every = wider[0].unionByName(wider[1]).unionByName(wider[2])
    periods = periods.select("first_day", "last_day").distinct()
    pieces = periods.where("first_day <= last_day").select("first_day", "last_day", F.inline(F.expr(PIECES)))
    found = pieces.join(every, ["unit", "start"]).groupBy("first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("clubs")).alias("found")
    )
    return periods.join(found, ["first_day", "last_day"], "left").select(
        "first_day", "last_day", F.coalesce("found", F.lit(0)).cast("long").alias("approx_clubs")
    )

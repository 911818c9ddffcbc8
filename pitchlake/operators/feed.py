"""Quality operators over the raw match feed: validation, dedupe, audits.

The feed is delivered as CSV lines with exact repeats, resends of the same
fixture in later files, late lines and junk values. ``clean_fixtures`` is the
one definition of a usable fixture that every league analysis builds on:
valid rows only, and per fixture the latest delivery.

Latest-per-key is computed with ``max`` over a struct of the ordering columns
and the payload. That is an ordinary aggregate: Spark combines it on the map
side, so a key repeated millions of times never lands whole in one task, as
it would with a window over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.text import PLAIN_DECIMAL_PATTERN, col, day_first_date, digits_int, season_of

FIXTURE_KEY = ("div", "match_date", "home_team", "away_team")
# What ``validate_match_rows`` reads.
CHECKED_COLUMNS = ("source_file", "received_at", "home_team", "away_team", "match_date", "fthg", "ftag")
DELIVERY_ORDER = ("received_at", "source_file")

def _blank(c) -> F.Column:
    return c.isNull() | (F.trim(c) == "")


def with_checks(df: DataFrame) -> DataFrame:
    """Add the typed fields and check results of ``validate_match_rows`` to every column.

    Added: ``match_day`` (date), ``home_goals``, ``away_goals`` (int),
    ``valid`` and ``reasons``. Checks, in the alphabetical order ``reasons``
    lists them: ``bad_date`` (not a real day-first date), ``bad_goals`` (either
    goal text not digits only, or beyond 32 bits), ``missing_team`` (a team NULL
    or blank) and ``same_team`` (both teams equal after trimming, ignoring case).
    """
    home, away = col("home_team"), col("away_team")
    day = day_first_date("match_date")
    typed = df.select(
        "*",
        day.alias("match_day"),
        digits_int("fthg").alias("home_goals"),
        digits_int("ftag").alias("away_goals"),
    )
    bad_date = F.col("match_day").isNull()
    bad_goals = F.col("home_goals").isNull() | F.col("away_goals").isNull()
    missing = _blank(home) | _blank(away)
    # Case-insensitive equality through the lower-case collation: the same
    # test as comparing lower-cased names, without building lower-cased copies.
    same = ~missing & (F.collate(F.trim(home), "UTF8_LCASE") == F.collate(F.trim(away), "UTF8_LCASE"))
    reasons = F.concat_ws(
        ",",
        F.when(bad_date, F.lit("bad_date")),
        F.when(bad_goals, F.lit("bad_goals")),
        F.when(missing, F.lit("missing_team")),
        F.when(same, F.lit("same_team")),
    )
    return typed.withColumns(
        {
            "reasons": F.when(reasons != "", reasons),
            "valid": ~(bad_date | bad_goals | missing | same),
        }
    )


def validate_match_rows(df: DataFrame) -> DataFrame:
    """Every feed row with its typed date and goals, a ``valid`` flag and the failed checks."""
    return with_checks(df).select(
        "source_file",
        "received_at",
        "home_team",
        "away_team",
        F.col("match_day").alias("match_date"),
        "home_goals",
        "away_goals",
        "valid",
        "reasons",
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], payload: Sequence[str] | None = None
) -> DataFrame:
    """The greatest row per ``key`` by ``order``, then by the payload columns.

    Columns compare in the given order with NULL lowest, so exact repeats
    collapse to one row. Rows with a NULL key column are dropped. Key columns of
    the payload come from the group itself, so a later filter on them reaches
    the scan.
    """
    key = list(key)
    payload = [c for c in (payload or df.columns)]
    ranked = list(order) + [c for c in payload if c not in order and c not in key]
    packed = F.struct(*[col(c).alias(f"c{i}") for i, c in enumerate(ranked)])
    not_null = F.lit(True)
    for k in key:
        not_null = not_null & col(k).isNotNull()
    best = df.where(not_null).groupBy(*[col(k) for k in key]).agg(F.max(packed).alias("best"))
    fields = {c: F.col(f"best.c{i}") for i, c in enumerate(ranked)} | {k: col(k) for k in key}
    return best.select(*[fields[c].alias(c) for c in payload])


def dedupe_match_feed(df: DataFrame) -> DataFrame:
    """One row per fixture: the latest ``received_at``, then the larger ``source_file``.

    Rows still tied keep the greatest row comparing all columns in table order.
    """
    order = ["received_at", "source_file"]
    return latest_per_key(df, FIXTURE_KEY, order, df.columns)


def fixture_columns(columns: Sequence[str], extra: Sequence[str] = ()) -> list[str]:
    """Those of the feed's ``columns`` that ``clean_fixtures`` reads, in table order."""
    known = [*FIXTURE_KEY, *DELIVERY_ORDER]
    rest = [c for c in columns if c not in known]
    carried = rest[: 1 + max(rest.index(c) for c in ("fthg", "ftag", *extra))]
    return [c for c in columns if c in known or c in carried]


def clean_fixtures(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Usable fixtures: valid rows with a league, one per fixture, latest delivery.

    Columns: ``div, match_date`` (date), ``home_team, away_team, home_goals,
    away_goals, season`` and the raw columns named in ``extra`` (referee, cards,
    odds), as text.

    Deliveries that tie on arrival and file compare column by column in table
    order. The columns up to the last one needed decide between them just as the
    whole row would, so the columns after it are not read.
    """
    carried = [c for c in fixture_columns(df.columns, extra) if c not in FIXTURE_KEY and c not in DELIVERY_ORDER]
    checked = with_checks(df).where(F.col("valid") & F.col("div").isNotNull())
    latest = latest_per_key(checked, FIXTURE_KEY, DELIVERY_ORDER, [*FIXTURE_KEY, *carried])
    day = day_first_date("match_date")
    return latest.select(
        "div",
        day.alias("match_date"),
        "home_team",
        "away_team",
        digits_int("fthg").alias("home_goals"),
        digits_int("ftag").alias("away_goals"),
        season_of(day).alias("season"),
        *[col(c) for c in extra],
    )


def ingest_file_audit(df: DataFrame) -> DataFrame:
    """Per landing file: lines, rejected lines, repeated lines and date spans.

    Identical lines are counted together first, so the per-file step works on
    distinct lines with their multiplicity. Lines are told apart by their file
    and two 64-bit hashes, so that few of their columns are shuffled.
    """
    lines = [col(c) for c in df.columns]
    nulls = F.array(*[c.isNull() for c in lines])  # which columns are null doesn't show in a hash of them alone
    distinct = with_checks(df).groupBy("source_file", F.xxhash64(nulls, *lines), F.xxhash64(*lines, nulls)).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("valid").alias("valid"),
        F.first("match_day").alias("match_day"),
        F.first("received_at").alias("received_at"),
    )
    return distinct.groupBy("source_file").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~F.col("valid"), F.col("n")).otherwise(0)).alias("invalid_rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.min(F.when(F.col("valid"), F.col("match_day"))).alias("first_match_date"),
        F.max(F.when(F.col("valid"), F.col("match_day"))).alias("last_match_date"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def late_arrivals_report(df: DataFrame, late_days: int = 7) -> DataFrame:
    """Lateness per league and season: lines, lines later than ``late_days``, worst delay.

    Lateness is whole days from the match day to the day the line landed.
    """
    day = day_first_date("match_date")
    lines = df.select(
        col("div"),
        season_of(day).alias("season"),
        F.datediff(F.to_date(col("received_at")), day).alias("lateness"),
    ).where(F.col("div").isNotNull() & day.isNotNull())
    return lines.groupBy("div", "season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("lateness") > late_days).cast("long")).alias("late_rows"),
        F.max("lateness").cast("int").alias("max_lateness_days"),
    )


def resend_score_changes(df: DataFrame) -> DataFrame:
    """Fixtures whose deliveries disagree on the full-time score, with first and latest version.

    A fixture is (div, match_date, home_team, away_team) as stored; the first
    delivery is the earliest by (received_at, source_file, fthg, ftag) and
    the latest the greatest, NULL lowest. Everything is a map-side-combined
    aggregate per fixture.
    """
    key = list(FIXTURE_KEY)
    not_null = F.lit(True)
    for k in key:
        not_null = not_null & col(k).isNotNull()
    delivery = F.struct("received_at", "source_file", "fthg", "ftag")
    score = F.struct("fthg", "ftag")
    per_fixture = df.where(not_null).groupBy(*key).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(delivery).alias("first"),
        F.max(delivery).alias("latest"),
        F.min(score).alias("low"),
        F.max(score).alias("high"),
    )
    return per_fixture.where(~F.col("low").eqNullSafe(F.col("high"))).select(
        *key,
        "deliveries",
        F.col("first.fthg").alias("first_fthg"),
        F.col("first.ftag").alias("first_ftag"),
        F.col("latest.fthg").alias("latest_fthg"),
        F.col("latest.ftag").alias("latest_ftag"),
        F.col("first.received_at").alias("first_received_at"),
        F.col("latest.received_at").alias("latest_received_at"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """How full each column is, and what it holds: a row per column.

    Returns ``column_name, nulls, empty, numbers, distinct_values, most_common,
    most_common_rows, max_length``. Times are read as text with microseconds.
    Equal values of a column are counted together first, so a value that fills most
    rows costs no more than any other.
    """
    texts = []
    for name, kind in df.dtypes:
        value = F.date_format(col(name), "yyyy-MM-dd HH:mm:ss.SSSSSS") if kind.startswith("timestamp") else col(name)
        texts.append(F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value")))
    values = df.select(F.inline(F.array(*texts))).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    known, n = F.col("value").isNotNull(), F.col("n")

    def rows(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0))

    best = F.min(F.when(known, F.struct((-n).alias("n"), "value")))  # ties go to the smaller text
    return values.groupBy("column_name").agg(
        rows(~known).alias("nulls"),
        rows(F.col("value") == "").alias("empty"),
        rows(F.col("value").rlike(PLAIN_DECIMAL_PATTERN)).alias("numbers"),
        F.count("value").alias("distinct_values"),
        best["value"].alias("most_common"),
        F.coalesce(-best["n"], F.lit(0)).alias("most_common_rows"),
        F.max(F.length("value")).alias("max_length"),
    )

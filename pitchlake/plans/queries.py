"""Ready-to-run jobs over a folder of the lake's Parquet tables.

Each function takes a session and the folder holding ``match_results``,
``league_standings``, ``standing_corrections``, ``table_log`` and
``storage_listing`` (as ``<name>.parquet``), and returns a lazy DataFrame.
Jobs that must write a table first write it under the session's checkpoint
directory and return it read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions import names as N
from pitchlake.functions import text
from pitchlake.functions.text import col, lenient_int
from pitchlake.operators import feed, goals, league, periods, rows, standings, tablelog
from pitchlake.plans import clubnames
from pitchlake.plans.versioned import VersionedTable, changed_rows
from pitchlake.plans.warehouse import ResultsWarehouse, load_in_two_parts
from pitchlake.plans.workspace import fresh_folder
from pitchlake.sources import files

MATCHES, STANDINGS, CORRECTIONS = "match_results", "league_standings", "standing_corrections"
LOG, LISTING = "table_log", "storage_listing"

# Batch ids used when a job is run without its own.
FIRST_BATCH, SECOND_BATCH = 2_000_001, 2_999_999
# Club used by the single-club update and filter examples.
EXAMPLE_CLUB = "Pentorley Rangers"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return files.read_table(spark, folder, name)


def matches_with_year(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed with ``match_year_date`` added."""
    return goals.with_match_year(_t(spark, folder, MATCHES))


def fixtures(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """Clean fixtures of the raw feed, with the raw columns named in ``extra``."""
    return feed.clean_fixtures(_t(spark, folder, MATCHES), extra)


# Sources and sinks ---------------------------------------------------------

def avro_partitioned_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Standings written as Avro with one directory per league, read back."""
    out = fresh_folder(spark, "standings-by-div")
    df = N.prefix_year_columns(_t(spark, folder, STANDINGS), ["team", "div"])
    files.write_avro(df, out, ["div"])
    back = files.read_avro(spark, out)
    return back.select(*[c for c in back.columns if c != "div"], F.col("div").cast("string"))


def team_statistics_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Goals and published position per club and year, straight from the tables."""
    return goals.team_statistics(matches_with_year(spark, folder), _t(spark, folder, STANDINGS))


def parquet_write_compact(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Team statistics written as Parquet in at most ``max_files`` files, read back."""
    from pitchlake.plans.etl import read_statistics

    out = fresh_folder(spark, "team-statistics")
    files.write_parquet_compact(team_statistics_from_tables(spark, folder), out, max_files)
    return read_statistics(spark, out)


def _matches_by_div(spark: SparkSession, folder: str) -> str:
    out = fresh_folder(spark, "matches-by-div")
    files.write_parquet_partitioned(_t(spark, folder, MATCHES), out, "div", tasks=4)
    return out


def parquet_partitioned_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Matches written over four tasks, one directory per league, read back."""
    return files.read_partitioned_parquet(spark, _matches_by_div(spark, folder), "div")


def partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and data files per league directory of the matches-by-league folder."""
    df = files.read_partitioned_parquet(spark, _matches_by_div(spark, folder), "div")
    return files.partition_profile(df, "div")


# Projections and scalar conversions ---------------------------------------

def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away team, goals and match date of every feed line."""
    df = _t(spark, folder, MATCHES)
    return df.select(
        col("home_team").alias("home_team"),
        col("away_team").alias("away_team"),
        "fthg",
        "ftag",
        "match_date",
    )


def sanitize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with names made legal for Avro."""
    return N.sanitize_column_names(_t(spark, folder, MATCHES))


def prefix_year_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Club and the seventeen standings years as ``y2000`` ... ``y2016``."""
    return N.prefix_year_columns(_t(spark, folder, STANDINGS))


def filter_predicate(spark: SparkSession, folder: str, predicate: str | None = None) -> DataFrame:
    """Standings rows where a SQL predicate is true (default: one club)."""
    return _t(spark, folder, STANDINGS).where(predicate or f"team = '{EXAMPLE_CLUB}'")


def tag_batch_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines tagged by whether more than 30 bookmakers priced over/under."""
    df = _t(spark, folder, MATCHES).select("div", "match_date", "home_team", "away_team", "bbou")
    return goals.tag_batch_threshold(df, FIRST_BATCH, SECOND_BATCH)


def tag_batch_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Standings rows tagged by whether their 2006 cell is present."""
    df = _t(spark, folder, STANDINGS).select("team", "pos_2006")
    return goals.tag_batch_not_null(df, FIRST_BATCH, SECOND_BATCH)


def cast_int_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Goal texts with their lenient integer values."""
    df = _t(spark, folder, MATCHES)
    return df.select("fthg", "ftag", lenient_int("fthg").alias("fthg_int"), lenient_int("ftag").alias("ftag_int"))


def year_from_date(spark: SparkSession, folder: str) -> DataFrame:
    """Match date texts with their calendar year."""
    df = _t(spark, folder, MATCHES)
    return df.select("match_date", text.year_from_date("match_date").alias("match_year_date"))


def nonempty_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Length in code points of every non-empty referee name."""
    ref = col("referee")
    return _t(spark, folder, MATCHES).where(ref.isNotNull() & (ref != "")).select(
        F.length(ref).alias("referee_length")
    )


# Goals, standings and the flagship's parts -------------------------------

def home_away_goal_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Goals per club, calendar year and side."""
    return goals.home_away_goal_sums(matches_with_year(spark, folder))


def team_total_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Home plus away goals per club and year."""
    return goals.team_total_goals(matches_with_year(spark, folder))


def unpivot_standings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per standings row and year."""
    return goals.unpivot_standings(_t(spark, folder, STANDINGS))


def join_totals_to_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly goal totals joined to unpivoted standings on club and year."""
    totals = goals.team_total_goals(matches_with_year(spark, folder))
    longs = goals.unpivot_standings(_t(spark, folder, STANDINGS))
    return goals.join_on_keys(totals, longs, ["team", goals.YEAR])


# Mutable tables ----------------------------------------------------------

def standings_table_update(
    spark: SparkSession,
    folder: str,
    condition: str | None = None,
    assignments: dict | None = None,
) -> DataFrame:
    """Standings loaded as a versioned table, then cells set where a condition holds."""
    table = VersionedTable(spark, fresh_folder(spark, "standings-table"))
    table.overwrite(_t(spark, folder, STANDINGS))
    table.update_where(
        condition or f"team = '{EXAMPLE_CLUB}'",
        assignments or {"pos_2000": "'4'", "pos_2001": "'4'"},
    )
    return table.read()


def update_where_query(spark: SparkSession, folder: str) -> DataFrame:
    """Swap the 2014 and 2015 cells of every club whose name contains United."""
    table = VersionedTable(spark, fresh_folder(spark, "standings-swap"))
    table.overwrite(_t(spark, folder, STANDINGS))
    table.update_where("team LIKE '%United%'", {"pos_2014": "pos_2015", "pos_2015": "pos_2014"})
    return table.read()


def apply_standing_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Standings with the latest valid correction per cell applied, as a new version.

    Rejected corrections are written beside the table in ``rejected``.
    """
    root = fresh_folder(spark, "corrected-standings")
    base = _t(spark, folder, STANDINGS)
    corrected, rejected = standings.apply_standing_corrections(base, _t(spark, folder, CORRECTIONS))
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    table = VersionedTable(spark, f"{root}/table")
    table.overwrite(corrected, "CORRECT")
    return table.read()


def standings_cell_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid correction with the cell value before and after it."""
    return standings.standings_cell_history(_t(spark, folder, STANDINGS), _t(spark, folder, CORRECTIONS))


# Row functions ------------------------------------------------------------

def map_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each match as ``home v away`` with its goal difference."""
    df = _t(spark, folder, MATCHES).select("home_team", "away_team", "fthg", "ftag")
    return rows.map_rows(df, rows.fixture_and_goal_difference, rows.FIXTURE_SCHEMA)


def flat_map_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per goal scored, tagged with the scoring side."""
    df = _t(spark, folder, MATCHES).select("home_team", "away_team", "match_date", "fthg", "ftag")
    return rows.flat_map_rows(df, rows.one_row_per_goal, rows.GOAL_ROW_SCHEMA)


def filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines with more than two readable goals, chosen by a user predicate."""
    return rows.filter_rows(_t(spark, folder, MATCHES), rows.high_scoring, ["fthg", "ftag"])


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Standings bound to the record (team, div, pos_2016)."""
    return N.conform_schema(_t(spark, folder, STANDINGS), "team string, div string, pos_2016 string")


def transform_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Home team names through a chain of projection, rename, binding and map steps."""
    steps = [
        lambda d: d.select("home_team", "fthg", "ftag"),
        lambda d: d.withColumnRenamed("home_team", "name"),
        lambda d: N.conform_schema(d, "name string, fthg string, ftag string"),
        lambda d: d.select("name", "fthg"),
        lambda d: d.select(F.col("name").alias("club_name")),
    ]
    return rows.transform_chain(_t(spark, folder, MATCHES), steps)


# Feed quality -------------------------------------------------------------

def validate_match_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines written to a typed table, rejects with reasons to a quarantine; both read back."""
    root = fresh_folder(spark, "validated")
    checked = feed.validate_match_rows(_t(spark, folder, MATCHES))
    # One pass over the feed fills both folders, valid=true and valid=false.
    checked.write.partitionBy("valid").parquet(root)
    return spark.read.schema(checked.schema).parquet(root).select(*checked.columns)


def dedupe_match_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with one row per fixture, latest delivery, written as a table."""
    out = fresh_folder(spark, "deduped-feed")
    feed.dedupe_match_feed(_t(spark, folder, MATCHES)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ingest_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, rejects, repeats and date spans per landing file."""
    return feed.ingest_file_audit(_t(spark, folder, MATCHES))


def late_arrivals_report(spark: SparkSession, folder: str, late_days: int = 7) -> DataFrame:
    """Lateness of landed lines per league and season."""
    return feed.late_arrivals_report(_t(spark, folder, MATCHES), late_days)


def team_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Club names that differ only in case, spacing, accents or punctuation."""
    from pitchlake.operators.variants import team_name_variants as variants

    m = _t(spark, folder, MATCHES)
    s = _t(spark, folder, STANDINGS)
    names = m.select(F.explode(F.array("home_team", "away_team")).alias("name"))
    names = names.unionAll(s.select(F.col("team").alias("name")))
    return variants(names)


# League analyses -------------------------------------------------------------

def league_table_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """League tables per season computed from clean fixtures."""
    return league.league_table_by_season(fixtures(spark, folder))


def computed_vs_published_position(spark: SparkSession, folder: str) -> DataFrame:
    """Computed league positions against the published standings."""
    table = league.league_table_by_season(fixtures(spark, folder))
    return standings.computed_vs_published_position(table, _t(spark, folder, STANDINGS))


def standings_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Position change between consecutive standings years."""
    return standings.standings_year_over_year(_t(spark, folder, STANDINGS))


def head_to_head_record(spark: SparkSession, folder: str) -> DataFrame:
    """Record between every pair of clubs that met."""
    return league.head_to_head_record(fixtures(spark, folder))


def home_advantage_by_division(spark: SparkSession, folder: str) -> DataFrame:
    """Home, draw and away shares and mean goals per league season."""
    return league.home_advantage_by_division(fixtures(spark, folder))


def over_under_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of three-goal matches against the priced probability."""
    return league.over_under_rate(fixtures(spark, folder, "bbav_over_2_5", "bbav_under_2_5"))


def odds_implied_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Implied home-win probability deciles against observed home wins."""
    return league.odds_implied_calibration(fixtures(spark, folder, "bbavh", "bbavd", "bbava"))


def team_form_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Points from each club's previous five matches."""
    return league.team_form_rolling(fixtures(spark, folder))


def longest_unbeaten_run(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run without defeat per club."""
    return league.longest_unbeaten_run(fixtures(spark, folder))


def top_scoring_teams_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Three highest-scoring clubs per year by the flagship's totals."""
    return league.top_scoring_teams_per_year(team_statistics_from_tables(spark, folder))


def scoreline_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each full-time score per league."""
    return league.scoreline_distribution(fixtures(spark, folder))


def referee_discipline(spark: SparkSession, folder: str) -> DataFrame:
    """Matches and mean cards per referee."""
    cards = ("home_yellows", "away_yellows", "home_reds", "away_reds")
    return league.referee_discipline(fixtures(spark, folder, "referee", *cards))


def goals_rollup_by_division_year(spark: SparkSession, folder: str) -> DataFrame:
    """Matches and goals per league and year with subtotals and a grand total."""
    return league.goals_rollup_by_division_year(fixtures(spark, folder))


def standings_position_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Places shared by several clubs in the published standings."""
    return standings.standings_position_ties(_t(spark, folder, STANDINGS))


def bookmaker_margin_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Mean bookmaker overround per bookmaker and season."""
    prices = [f"{prefix}{result}" for _, prefix in league.BOOKMAKERS for result in "hda"]
    return league.bookmaker_margin_by_season(fixtures(spark, folder, *prices))


def standings_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Years a club is missing from the standings between two years it appears."""
    return standings.standings_gaps(_t(spark, folder, STANDINGS))


# Commit log and storage ---------------------------------------------------

def snapshot_files_at_version(spark: SparkSession, folder: str) -> DataFrame:
    """Data files of each table at its highest version."""
    return tablelog.snapshot_files_at_version(_t(spark, folder, LOG))


def table_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """One line per commit of each table."""
    return tablelog.table_version_history(_t(spark, folder, LOG))


def orphan_files_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files on storage that no commit mentions."""
    return tablelog.orphan_files_report(_t(spark, folder, LISTING), _t(spark, folder, LOG))


def table_storage_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes per table in live, removed and never-committed files."""
    return tablelog.table_storage_usage(_t(spark, folder, LISTING), _t(spark, folder, LOG))


def expire_stale_files(
    spark: SparkSession, folder: str, now: _dt.datetime | None = None, retention_hours: float = 168
) -> DataFrame:
    """Files a vacuum may delete, as of ``now`` (default: the last commit in the log)."""
    log = _t(spark, folder, LOG)
    if now is None:
        now = log.agg(F.max("committed_at")).first()[0]
    return tablelog.expire_stale_files(_t(spark, folder, LISTING), log, now, retention_hours)


# Ratings and graphs ----------------------------------------------------------

def massey_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares ratings per league season."""
    from pitchlake.operators.ratings import massey_ratings as massey

    return massey(fixtures(spark, folder))


def team_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of clubs on loss edges per league season."""
    from pitchlake.operators.ratings import team_pagerank as pagerank

    return pagerank(fixtures(spark, folder))


def connected_team_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clubs grouped into components of clubs that played each other."""
    from pitchlake.operators.ratings import connected_team_components as components

    return components(fixtures(spark, folder))


def poisson_strength_model(spark: SparkSession, folder: str) -> DataFrame:
    """Attack and defence strengths per club and season."""
    from pitchlake.operators.ratings import poisson_strength_model as poisson

    return poisson(fixtures(spark, folder))


# Sketches and samples ----------------------------------------------------------

def approx_distinct_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct club names per league."""
    from pitchlake.operators.sketches import approx_distinct_teams as distinct

    return distinct(_t(spark, folder, MATCHES))


def approx_goal_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate goal quantiles per league."""
    from pitchlake.operators.sketches import approx_goal_quantiles as quantiles

    return quantiles(_t(spark, folder, MATCHES))


def approx_frequent_home_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Home sides holding more than one percent of the feed."""
    from pitchlake.operators.sketches import approx_frequent_home_teams as frequent

    return frequent(_t(spark, folder, MATCHES))


def stratified_match_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About one percent of feed lines from every league, reproducibly."""
    from pitchlake.operators.sketches import stratified_sample

    return stratified_sample(_t(spark, folder, MATCHES), fraction, seed)


# Models ---------------------------------------------------------------------------

def outcome_from_odds_model(spark: SparkSession, folder: str) -> DataFrame:
    """Result probabilities for held-out seasons from pre-match prices."""
    from pitchlake.operators.models import outcome_from_odds_model as model

    return model(fixtures(spark, folder, "b365h", "b365d", "b365a"))


def over_under_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of three or more goals for held-out seasons."""
    from pitchlake.operators.models import over_under_classifier as model

    return model(fixtures(spark, folder, "bbav_over_2_5", "bbav_under_2_5"))


# Consistency reports ------------------------------------------------------------

def resend_score_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Fixtures whose resends changed the full-time score."""
    return feed.resend_score_changes(_t(spark, folder, MATCHES))


def league_size_check(spark: SparkSession, folder: str) -> DataFrame:
    """Clubs per league season from results against clubs with a published place."""
    table = league.league_table_by_season(fixtures(spark, folder))
    return standings.league_size_check(table, _t(spark, folder, STANDINGS))


def team_statistics_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """How many goals of the feed reach the team statistics, and why the others do not."""
    return goals.reconcile_statistics(matches_with_year(spark, folder), _t(spark, folder, STANDINGS))


def table_before_each_match(spark: SparkSession, folder: str) -> DataFrame:
    """Where both clubs stood in the league table before each match."""
    return league.table_before_each_match(fixtures(spark, folder))


# Prices and names ------------------------------------------------------------


def standings_known_at_match(spark: SparkSession, folder: str) -> DataFrame:
    """Both clubs' places of the season before every match, as known on its day."""
    return standings.standings_known_at_match(
        fixtures(spark, folder), _t(spark, folder, STANDINGS), _t(spark, folder, CORRECTIONS)
    )


def clubs_in_any_period(spark: SparkSession, folder: str, first_year: int = 1995, last_year: int = 2017) -> DataFrame:
    """How many clubs played in each span of whole years, from stored summaries of each day."""
    summaries = VersionedTable(spark, fresh_folder(spark, "club-summaries"))
    periods.extend_summaries(summaries, _t(spark, folder, MATCHES))
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("a"))
    spans = years.select("a", F.explode(F.sequence("a", F.lit(last_year))).alias("b"))
    asked = spans.select(F.make_date("a", F.lit(1), F.lit(1)).alias("first_day"), F.make_date("b", F.lit(12), F.lit(31)).alias("last_day"))
    return periods.clubs_in_periods(summaries.read(), asked)


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How full each column of the feed is, and what it holds."""
    return feed.column_profile(_t(spark, folder, MATCHES))


def restated_league_tables(spark: SparkSession, folder: str) -> DataFrame:
    """League tables as known at the end of each season beside those known now."""
    return league.restated_league_tables(_t(spark, folder, MATCHES))


def table_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What applying the corrections did to the standings, row by row, from the two stored versions."""
    table = VersionedTable(spark, fresh_folder(spark, "standings-versions"))
    before = table.overwrite(_t(spark, folder, STANDINGS))
    corrected, _ = standings.apply_standing_corrections(table.read(before), _t(spark, folder, CORRECTIONS))
    after = table.overwrite(corrected, "CORRECT")
    return changed_rows(table.read(before), table.read(after))


def complete_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Published standings with gaps filled from results, written as a table and read back."""
    table = VersionedTable(spark, fresh_folder(spark, "complete-standings"))
    table.overwrite(standings.completed_standings(_t(spark, folder, STANDINGS), league.league_table_by_season(fixtures(spark, folder))))
    return table.read()


def restorable_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Which versions of each table can still be read with the files on storage."""
    return tablelog.restorable_versions(_t(spark, folder, LISTING), _t(spark, folder, LOG))


def unify_club_names(spark: SparkSession, folder: str) -> DataFrame:
    """Team statistics after matches and standings were rewritten with one name per club."""
    root = fresh_folder(spark, "unified-clubs")
    return clubnames.unify_club_names(_t(spark, folder, MATCHES), _t(spark, folder, STANDINGS), root)


def load_results_warehouse(
    spark: SparkSession, folder: str, since: _dt.datetime = _dt.datetime(2016, 1, 1)
) -> DataFrame:
    """The matches of a new results warehouse: lines received before ``since`` are loaded first, then the rest."""
    warehouse = ResultsWarehouse(spark, fresh_folder(spark, "results-warehouse"))
    load_in_two_parts(warehouse, _t(spark, folder, MATCHES), since)
    return warehouse.matches()

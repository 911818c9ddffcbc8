"""Reference SQL (DuckDB dialect) stating what the jobs in ``queries`` return.

Each constant is a complete query over the tables registered as views under
their own names. The test suite runs them next to the Spark jobs and
compares the rows. They restate each rule the plain way: windows with
``row_number`` where the jobs use map-side-combinable aggregates, a second
aggregation where the jobs stack rows. Shared rules are built by the
helpers below.
"""

from __future__ import annotations

from pitchlake.streaming.feeds import FEED_COLUMNS

YEARS = range(2000, 2017)


def lenient(c: str) -> str:
    """Integer part of a decimal text, NULL when unreadable or out of range."""
    return rf"TRY_CAST(NULLIF(regexp_extract({c}, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1), '') AS INTEGER)"


def digits(c: str) -> str:
    """Value of a digits-only text."""
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS INTEGER) END)"


def price(c: str) -> str:
    """A plain decimal price above 1."""
    return (
        rf"(CASE WHEN regexp_full_match({c}, '[0-9]+(\.[0-9]+)?') AND TRY_CAST({c} AS DOUBLE) > 1 "
        rf"THEN TRY_CAST({c} AS DOUBLE) END)"
    )


def day(c: str) -> str:
    """Calendar day of a day-first date text, two-digit years in 1950-2049."""
    y = f"TRY_CAST(split_part({c}, '/', 3) AS INTEGER)"
    full = f"(CASE WHEN length(split_part({c}, '/', 3)) = 4 THEN {y} WHEN {y} < 50 THEN {y} + 2000 ELSE {y} + 1900 END)"
    iso = (
        f"printf('%04d-%02d-%02d', {full}, TRY_CAST(split_part({c}, '/', 2) AS INTEGER), "
        f"TRY_CAST(split_part({c}, '/', 1) AS INTEGER))"
    )
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{2}}|[0-9]{{4}})') "
        f"AND {full} > 0 THEN TRY_CAST({iso} AS DATE) END)"
    )


def season(d: str) -> str:
    return f"(CASE WHEN month({d}) >= 7 THEN CAST(year({d}) AS INTEGER) ELSE CAST(year({d}) AS INTEGER) - 1 END)"


_BLANK = "({c} IS NULL OR trim({c}) = '')"
_ANY_BLANK = f"({_BLANK.format(c='home_team')} OR {_BLANK.format(c='away_team')})"

# Every feed line with its typed day and goals and its failed checks (r = '' when valid).
CHECKED_CTE = f"""checked AS (
  SELECT *, {day('match_date')} AS match_day,
         {digits('fthg')} AS home_goals, {digits('ftag')} AS away_goals,
         concat_ws(',',
           CASE WHEN {day('match_date')} IS NULL THEN 'bad_date' END,
           CASE WHEN {digits('fthg')} IS NULL OR {digits('ftag')} IS NULL THEN 'bad_goals' END,
           CASE WHEN {_ANY_BLANK} THEN 'missing_team' END,
           CASE WHEN NOT {_ANY_BLANK} AND lower(trim(home_team)) = lower(trim(away_team)) THEN 'same_team' END
         ) AS r
  FROM match_results)"""

_TIE_ORDER = ", ".join(
    ["received_at DESC", "source_file DESC"]
    + [f"{c} DESC NULLS LAST" for c in FEED_COLUMNS if c not in ("received_at", "source_file")]
)

# Clean fixtures: valid lines with a league, the latest delivery per fixture.
CLEAN_CTE = f"""{CHECKED_CTE},
latest AS (
  SELECT *, row_number() OVER (PARTITION BY div, match_date, home_team, away_team ORDER BY {_TIE_ORDER}) AS rn
  FROM checked WHERE r = '' AND div IS NOT NULL),
clean AS (
  SELECT div, match_day AS match_date, home_team, away_team, home_goals, away_goals,
         {season('match_day')} AS season, referee, home_yellows, away_yellows, home_reds, away_reds,
         {", ".join(c for c in FEED_COLUMNS if c.startswith(("b365", "bw", "iw", "lb", "ps", "wh", "vc", "bbav")))}
  FROM latest WHERE rn = 1)"""

_APPEARANCES = """appearances AS (
  SELECT div, season, match_date, home_team AS team, away_team AS opponent, 'H' AS side,
         home_goals AS gf, away_goals AS ga FROM clean
  UNION ALL
  SELECT div, season, match_date, away_team, home_team, 'A', away_goals, home_goals FROM clean),
pointed AS (
  SELECT *, CAST(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 WHEN gf < ga THEN 0 END AS INTEGER) AS points
  FROM appearances)"""

_UNPIVOT = "CASE y " + " ".join(f"WHEN {y} THEN pos_{y}" for y in YEARS) + " END"

STANDINGS_LONG_CTE = f"""standings_long AS (
  SELECT team, div, CAST(y AS INTEGER) AS year, {_UNPIVOT} AS cell
  FROM league_standings, range(2000, 2017) AS t(y))"""

_GOAL_LINES = f"""lines AS (
  SELECT home_team, away_team, CAST(year({day('match_date')}) AS INTEGER) AS y,
         {lenient('fthg')} AS hg, {lenient('ftag')} AS ag FROM match_results)"""

HOME_AWAY_GOAL_SUMS = f"""WITH {_GOAL_LINES}
SELECT home_team AS team, y AS match_year_date, 'home' AS side, CAST(sum(hg) AS BIGINT) AS goals
FROM lines WHERE home_team IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT away_team, y, 'away', CAST(sum(ag) AS BIGINT)
FROM lines WHERE away_team IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2"""

TOTALS_CTE = f"""{_GOAL_LINES},
home AS (SELECT home_team AS team, y, sum(hg) AS g FROM lines
         WHERE home_team IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2),
away AS (SELECT away_team AS team, y, sum(ag) AS g FROM lines
         WHERE away_team IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2),
totals AS (SELECT home.team, home.y AS match_year_date, CAST(home.g + away.g AS BIGINT) AS total_goals
           FROM home JOIN away ON home.team = away.team AND home.y = away.y)"""

TEAM_TOTAL_GOALS = f"WITH {TOTALS_CTE} SELECT * FROM totals"

TEAM_STATISTICS = f"""WITH {TOTALS_CTE}, {STANDINGS_LONG_CTE}
SELECT totals.team, totals.match_year_date, totals.total_goals, s.cell AS epl_standing
FROM totals JOIN standings_long s ON totals.team = s.team AND totals.match_year_date = s.year"""

UNPIVOT_STANDINGS = f"""WITH {STANDINGS_LONG_CTE}
SELECT team, year AS match_year_date, cell AS epl_standing FROM standings_long"""

TOP_SCORING_TEAMS_PER_YEAR = f"""WITH stats AS ({TEAM_STATISTICS}),
best AS (SELECT match_year_date, team, max(total_goals) AS total_goals
         FROM (SELECT DISTINCT * FROM stats) WHERE total_goals IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY match_year_date ORDER BY total_goals DESC) AS INTEGER) AS rank
           FROM best)
SELECT match_year_date, team, total_goals, rank FROM ranked WHERE rank <= 3"""

CAST_INT_LENIENT = f"""SELECT fthg, ftag, {lenient('fthg')} AS fthg_int, {lenient('ftag')} AS ftag_int
FROM match_results"""

YEAR_FROM_DATE = f"""SELECT match_date, CAST(year({day('match_date')}) AS INTEGER) AS match_year_date
FROM match_results"""

NONEMPTY_LENGTHS = """SELECT CAST(length(referee) AS INTEGER) AS referee_length
FROM match_results WHERE referee IS NOT NULL AND referee <> ''"""

PROJECT_COLUMNS = "SELECT home_team, away_team, fthg, ftag, match_date FROM match_results"

SANITIZE_COLUMN_NAMES = "SELECT * FROM match_results"

PREFIX_YEAR_COLUMNS = "SELECT team, " + ", ".join(f"pos_{y} AS y{y}" for y in YEARS) + " FROM league_standings"

FILTER_PREDICATE = "SELECT * FROM league_standings WHERE team = 'Pentorley Rangers'"

TAG_BATCH_THRESHOLD = f"""SELECT div, match_date, home_team, away_team, bbou,
       CAST(CASE WHEN {lenient('bbou')} > 30 THEN 2000001 ELSE 2999999 END AS INTEGER) AS batch_id
FROM match_results"""

TAG_BATCH_NOT_NULL = """SELECT team, pos_2006,
       CAST(CASE WHEN pos_2006 IS NOT NULL THEN 2000001 ELSE 2999999 END AS INTEGER) AS batch_id
FROM league_standings"""

CONFORM_SCHEMA = "SELECT team, div, pos_2016 FROM league_standings"

TRANSFORM_CHAIN = "SELECT home_team AS club_name FROM match_results"

STANDINGS_AS_STORED = "SELECT * FROM league_standings"

STANDINGS_WITH_YEAR_PREFIX = (
    "SELECT team, " + ", ".join(f"pos_{y} AS y{y}" for y in YEARS) + ", div FROM league_standings"
)

MATCHES_DIV_LAST = (
    "SELECT " + ", ".join(c for c in FEED_COLUMNS if c != "div") + ", div FROM match_results"
)

STANDINGS_TABLE_UPDATE = "SELECT team, " + ", ".join(
    f"CASE WHEN team = 'Pentorley Rangers' THEN '4' ELSE pos_{y} END AS pos_{y}" if y in (2000, 2001) else f"pos_{y}"
    for y in YEARS
) + ", div FROM league_standings"

UPDATE_WHERE = "SELECT team, " + ", ".join(
    f"CASE WHEN team LIKE '%United%' THEN pos_2015 ELSE pos_2014 END AS pos_2014" if y == 2014
    else f"CASE WHEN team LIKE '%United%' THEN pos_2014 ELSE pos_2015 END AS pos_2015" if y == 2015
    else f"pos_{y}"
    for y in YEARS
) + ", div FROM league_standings"

MAP_ROWS = f"""SELECT home_team || ' v ' || away_team AS fixture,
       CAST({lenient('fthg')} - {lenient('ftag')} AS INTEGER) AS goal_diff
FROM match_results"""

FLAT_MAP_ROWS = f"""WITH g AS (
  SELECT home_team, away_team, match_date,
         greatest(coalesce({lenient('fthg')}, 0), 0) AS h, greatest(coalesce({lenient('ftag')}, 0), 0) AS a
  FROM match_results)
SELECT home_team, away_team, match_date, 'H' AS side FROM g, range(0, 1000) AS t(i) WHERE i < h
UNION ALL
SELECT home_team, away_team, match_date, 'A' FROM g, range(0, 1000) AS t(i) WHERE i < a"""

FILTER_ROWS = f"""SELECT * FROM match_results
WHERE {lenient('fthg')} + {lenient('ftag')} > 2"""

VALIDATE_MATCH_ROWS = f"""WITH {CHECKED_CTE}
SELECT source_file, received_at, home_team, away_team, match_day AS match_date, home_goals, away_goals,
       r = '' AS valid, NULLIF(r, '') AS reasons
FROM checked"""

DEDUPE_MATCH_FEED = f"""SELECT {", ".join(FEED_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY div, match_date, home_team, away_team ORDER BY {_TIE_ORDER}) AS rn
  FROM match_results
  WHERE div IS NOT NULL AND match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL)
WHERE rn = 1"""

INGEST_FILE_AUDIT = f"""WITH {CHECKED_CTE},
per_file AS (
  SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE r <> '') AS invalid_rows,
         min(match_day) FILTER (WHERE r = '') AS first_match_date,
         max(match_day) FILTER (WHERE r = '') AS last_match_date,
         min(received_at) AS first_received_at, max(received_at) AS last_received_at
  FROM checked GROUP BY source_file),
distinct_rows AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM match_results) GROUP BY source_file)
SELECT p.source_file, p.rows, p.invalid_rows, p.rows - d.n AS repeated_rows, p.first_match_date,
       p.last_match_date, p.first_received_at, p.last_received_at
FROM per_file p JOIN distinct_rows d ON p.source_file = d.source_file"""

LATE_ARRIVALS_REPORT = f"""WITH l AS (
  SELECT div, {day('match_date')} AS d, received_at FROM match_results)
SELECT div, {season('d')} AS season, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', d, CAST(received_at AS DATE)) > 7) AS late_rows,
       CAST(max(date_diff('day', d, CAST(received_at AS DATE))) AS INTEGER) AS max_lateness_days
FROM l WHERE div IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2"""

LEAGUE_TABLE_CTE = f"""{CLEAN_CTE}, {_APPEARANCES},
tab AS (
  SELECT div, season, team, count(*) AS played,
         count(*) FILTER (WHERE gf > ga) AS won, count(*) FILTER (WHERE gf = ga) AS drawn,
         count(*) FILTER (WHERE gf < ga) AS lost,
         CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
  FROM appearances WHERE div <> 'INT0' GROUP BY 1, 2, 3),
league AS (
  SELECT div, season, team, played, won, drawn, lost, goals_for, goals_against,
         3 * won + drawn AS points,
         CAST(rank() OVER (PARTITION BY div, season
                           ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC)
              AS INTEGER) AS position
  FROM tab)"""

LEAGUE_TABLE_BY_SEASON = f"WITH {LEAGUE_TABLE_CTE} SELECT * FROM league"

COMPUTED_VS_PUBLISHED_POSITION = f"""WITH {LEAGUE_TABLE_CTE}, {STANDINGS_LONG_CTE.replace('FROM league_standings', 'FROM (SELECT DISTINCT * FROM league_standings)')},
published AS (SELECT team, year, min({digits('cell')}) AS position FROM standings_long GROUP BY 1, 2)
SELECT l.team, l.season AS year, l.div, l.position AS computed_position, p.position AS published_position,
       l.position - p.position AS difference
FROM league l JOIN published p ON l.team = p.team AND l.season = p.year"""

STANDINGS_YEAR_OVER_YEAR = f"""WITH {STANDINGS_LONG_CTE},
pos AS (SELECT team, year, min({digits('cell')}) AS position FROM standings_long GROUP BY 1, 2)
SELECT c.team, c.year, p.position AS previous_position, c.position, p.position - c.position AS change
FROM pos c JOIN pos p ON c.team = p.team AND p.year = c.year - 1
WHERE c.position IS NOT NULL AND p.position IS NOT NULL"""

HEAD_TO_HEAD_RECORD = f"""WITH {CLEAN_CTE},
p AS (SELECT least(home_team, away_team) AS club_a, greatest(home_team, away_team) AS club_b,
             CASE WHEN home_team < away_team THEN home_goals ELSE away_goals END AS ga,
             CASE WHEN home_team < away_team THEN away_goals ELSE home_goals END AS gb FROM clean)
SELECT club_a, club_b, count(*) AS meetings, count(*) FILTER (WHERE ga > gb) AS a_wins,
       count(*) FILTER (WHERE ga < gb) AS b_wins, count(*) FILTER (WHERE ga = gb) AS draws,
       CAST(sum(ga) AS BIGINT) AS a_goals, CAST(sum(gb) AS BIGINT) AS b_goals
FROM p GROUP BY 1, 2"""

HOME_ADVANTAGE_BY_DIVISION = f"""WITH {CLEAN_CTE}
SELECT div, season, count(*) AS matches,
       count(*) FILTER (WHERE home_goals > away_goals) / count(*) AS home_win_share,
       count(*) FILTER (WHERE home_goals = away_goals) / count(*) AS draw_share,
       count(*) FILTER (WHERE home_goals < away_goals) / count(*) AS away_win_share,
       avg(home_goals) AS mean_home_goals, avg(away_goals) AS mean_away_goals
FROM clean GROUP BY 1, 2"""

OVER_UNDER_RATE = f"""WITH {CLEAN_CTE},
p AS (SELECT *, (1 / {price('bbav_over_2_5')}) / (1 / {price('bbav_over_2_5')} + 1 / {price('bbav_under_2_5')}) AS implied
      FROM clean)
SELECT div, season, count(*) AS matches,
       count(*) FILTER (WHERE home_goals + away_goals >= 3) / count(*) AS over_share,
       count(implied) AS priced_matches, avg(implied) AS implied_over
FROM p GROUP BY 1, 2"""

ODDS_IMPLIED_CALIBRATION = f"""WITH {CLEAN_CTE},
p AS (SELECT (1 / {price('bbavh')}) / (1 / {price('bbavh')} + 1 / {price('bbavd')} + 1 / {price('bbava')}) AS p,
             home_goals > away_goals AS home_win FROM clean)
SELECT CAST(least(floor(10 * p), 9) AS INTEGER) AS bucket, count(*) AS matches, avg(p) AS mean_implied,
       avg(CAST(home_win AS DOUBLE)) AS home_win_share
FROM p WHERE p IS NOT NULL GROUP BY 1"""

_BOOKS = ("b365", "bw", "iw", "lb", "ps", "wh", "vc")
_BETS = " UNION ALL ".join(
    f"SELECT div, season, (1 / {price(f'bbav{x}')}) / all_prices AS chance, "
    f"greatest({', '.join(price(f'{book}{x}') for book in _BOOKS)}) AS best, home_goals {sign} away_goals AS happened FROM priced"
    for x, sign in (("h", ">"), ("d", "="), ("a", "<"))
)
VALUE_BET_BACKTEST = f"""WITH {CLEAN_CTE},
priced AS (SELECT *, 1 / {price('bbavh')} + 1 / {price('bbavd')} + 1 / {price('bbava')} AS all_prices
           FROM clean WHERE div <> 'INT0'),
bets AS ({_BETS})
SELECT div, season, count(*) AS bets, count(*) FILTER (happened) AS won,
       coalesce(sum(best) FILTER (happened), 0) AS returned
FROM bets WHERE chance * best - 1.05 > 1e-9 GROUP BY 1, 2"""

_APPEARANCE_ORDER = (
    "PARTITION BY team ORDER BY match_date, div, opponent, CASE side WHEN 'H' THEN 0 ELSE 1 END, "
    "gf NULLS FIRST, ga NULLS FIRST"
)

TEAM_FORM_ROLLING = f"""WITH {CLEAN_CTE}, {_APPEARANCES}
SELECT team, match_date, div, opponent, side, points,
       CAST(coalesce(sum(points) OVER ({_APPEARANCE_ORDER} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0) AS BIGINT)
         AS form_points,
       CAST(count(points) OVER ({_APPEARANCE_ORDER} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS INTEGER)
         AS form_matches
FROM pointed"""

LONGEST_UNBEATEN_RUN = f"""WITH {CLEAN_CTE}, {_APPEARANCES},
seq AS (SELECT team, match_date, coalesce(points = 0, false) AS lost,
               row_number() OVER ({_APPEARANCE_ORDER}) AS s FROM pointed),
runs AS (SELECT *, sum(CASE WHEN lost THEN 1 ELSE 0 END) OVER (PARTITION BY team ORDER BY s) AS run FROM seq),
spans AS (SELECT team, run, count(*) AS len, min(s) AS first_s, arg_min(match_date, s) AS run_start,
                 arg_max(match_date, s) AS run_end FROM runs WHERE NOT lost GROUP BY 1, 2),
best AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY len DESC, first_s) AS k FROM spans)
SELECT t.team, CAST(coalesce(b.len, 0) AS BIGINT) AS longest_unbeaten, b.run_start, b.run_end
FROM (SELECT DISTINCT team FROM seq) t LEFT JOIN best b ON t.team = b.team AND b.k = 1"""

SCORELINE_DISTRIBUTION = f"""WITH {CLEAN_CTE},
c AS (SELECT div, home_goals, away_goals, count(*) AS matches FROM clean GROUP BY 1, 2, 3)
SELECT *, matches / sum(matches) OVER (PARTITION BY div) AS share FROM c"""

REFEREE_DISCIPLINE = f"""WITH {CLEAN_CTE},
r AS (SELECT lower(trim(referee)) AS referee, {digits('home_yellows')} + {digits('away_yellows')} AS y,
             {digits('home_reds')} + {digits('away_reds')} AS rd FROM clean)
SELECT referee, count(*) AS matches, avg(y) AS mean_yellow, avg(rd) AS mean_red
FROM r WHERE referee IS NOT NULL AND referee <> '' AND length(referee) <= 100 GROUP BY 1"""

GOALS_ROLLUP_BY_DIVISION_YEAR = f"""WITH {CLEAN_CTE}
SELECT div, CAST(year(match_date) AS INTEGER) AS year, count(*) AS matches,
       CAST(sum(home_goals + away_goals) AS BIGINT) AS goals
FROM clean GROUP BY ROLLUP (div, CAST(year(match_date) AS INTEGER))"""

STANDINGS_POSITION_TIES = f"""WITH {STANDINGS_LONG_CTE.replace('FROM league_standings', 'FROM (SELECT DISTINCT * FROM league_standings)')},
c AS (SELECT div, year, {digits('cell')} AS position, team FROM standings_long)
SELECT div, year, position, count(DISTINCT team) AS clubs, list_sort(list(DISTINCT team)) AS teams
FROM c WHERE position IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT team) >= 2"""

_BOOKS = (("B365", "b365"), ("BW", "bw"), ("IW", "iw"), ("LB", "lb"), ("PS", "ps"), ("WH", "wh"), ("VC", "vc"))

BOOKMAKER_MARGIN_BY_SEASON = f"""WITH {CLEAN_CTE},
o AS ({" UNION ALL ".join(
    f"SELECT '{n}' AS bookmaker, season, 1 / {price(p + 'h')} + 1 / {price(p + 'd')} + 1 / {price(p + 'a')} - 1 AS o FROM clean"
    for n, p in _BOOKS)})
SELECT bookmaker, season, count(*) AS priced_matches, avg(o) AS mean_overround
FROM o WHERE o IS NOT NULL GROUP BY 1, 2"""

STANDINGS_GAPS = f"""WITH {STANDINGS_LONG_CTE},
p AS (SELECT team, year, max(CASE WHEN cell IS NOT NULL THEN 1 ELSE 0 END) AS present FROM standings_long GROUP BY 1, 2),
m AS (SELECT *, min(CASE WHEN present = 1 THEN year END) OVER (PARTITION BY team) AS first_year,
             max(CASE WHEN present = 1 THEN year END) OVER (PARTITION BY team) AS last_year,
             sum(present) OVER (PARTITION BY team ORDER BY year) AS island FROM p),
g AS (SELECT * FROM m WHERE present = 0 AND year > first_year AND year < last_year)
SELECT team, year, CAST(count(*) OVER (PARTITION BY team, island) AS INTEGER) AS gap_length FROM g"""

_LIVES = """acts AS (SELECT DISTINCT table_path, path, action, version, size_bytes, partition_values, deletion_timestamp
         FROM table_log WHERE action IN ('add', 'remove')),
lives AS (
  SELECT table_path, path,
         min(version) FILTER (WHERE action = 'add') AS add_version,
         min(version) FILTER (WHERE action = 'remove') AS remove_version,
         arg_min(size_bytes, version) FILTER (WHERE action = 'add') AS size_bytes,
         arg_min(partition_values, version) FILTER (WHERE action = 'add') AS partition_values,
         max(deletion_timestamp) FILTER (WHERE action = 'remove') AS deletion_timestamp,
         table_path || '/' || url_decode(replace(path, '+', '%2B')) AS full_path
  FROM acts GROUP BY table_path, path),
cur AS (SELECT table_path, max(version) AS v, max(committed_at) AS last_commit FROM table_log GROUP BY 1)"""

SNAPSHOT_FILES_AT_VERSION = f"""WITH {_LIVES}
SELECT l.table_path, l.path, l.size_bytes, l.partition_values, l.add_version AS added_version
FROM lives l JOIN cur c ON l.table_path = c.table_path
WHERE l.add_version <= c.v AND (l.remove_version IS NULL OR l.remove_version > c.v)"""

TABLE_VERSION_HISTORY = f"""WITH {_LIVES},
a AS (SELECT DISTINCT * FROM table_log),
commits AS (
  SELECT table_path, version, max(committed_at) AS committed_at,
         max(operation) FILTER (WHERE action = 'commitInfo') AS operation,
         count(*) FILTER (WHERE action = 'add') AS files_added,
         count(*) FILTER (WHERE action = 'remove') AS files_removed,
         CAST(coalesce(sum(size_bytes) FILTER (WHERE action = 'add'), 0) AS BIGINT) AS bytes_added,
         CAST(coalesce(sum(size_bytes) FILTER (WHERE action = 'remove'), 0) AS BIGINT) AS bytes_removed
  FROM a GROUP BY 1, 2)
SELECT c.*, (SELECT count(*) FROM lives l WHERE l.table_path = c.table_path AND l.add_version <= c.version
             AND (l.remove_version IS NULL OR l.remove_version > c.version)) AS live_files
FROM commits c"""

_LISTED = f"""{_LIVES},
tables AS (SELECT DISTINCT table_path FROM table_log),
owned AS (
  SELECT s.path, s.size_bytes, s.modified_at, arg_max(t.table_path, length(t.table_path)) AS table_path
  FROM storage_listing s JOIN tables t ON starts_with(s.path, t.table_path || '/')
  GROUP BY 1, 2, 3),
files AS (
  SELECT * FROM owned
  WHERE NOT starts_with(substr(path, length(table_path) + 2), '_delta_log/')
    AND NOT starts_with(split_part(path, '/', -1), '.') AND NOT starts_with(split_part(path, '/', -1), '_')),
classified AS (
  SELECT f.*, c.last_commit, l.remove_version, l.deletion_timestamp,
         CASE WHEN l.full_path IS NULL THEN 'orphan'
              WHEN l.add_version <= c.v AND (l.remove_version IS NULL OR l.remove_version > c.v) THEN 'live'
              ELSE 'removed' END AS class
  FROM files f JOIN cur c ON f.table_path = c.table_path
  LEFT JOIN lives l ON l.table_path = f.table_path AND l.full_path = f.path)"""

ORPHAN_FILES_REPORT = f"""WITH {_LISTED}
SELECT table_path, path, size_bytes, modified_at, modified_at > last_commit AS newer_than_last_commit
FROM classified WHERE class = 'orphan'"""

TABLE_STORAGE_USAGE = f"""WITH {_LISTED}
SELECT table_path, class, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM classified GROUP BY 1, 2"""

EXPIRE_STALE_FILES = f"""WITH {_LISTED},
cut AS (SELECT max(committed_at) - INTERVAL 168 HOUR AS t FROM table_log)
SELECT table_path, path, size_bytes,
       CASE WHEN class = 'removed' AND remove_version IS NOT NULL AND deletion_timestamp <= (SELECT t FROM cut)
            THEN 'removed'
            WHEN class = 'orphan' AND modified_at <= (SELECT t FROM cut) THEN 'untracked' END AS reason
FROM classified
WHERE (class = 'removed' AND remove_version IS NOT NULL AND deletion_timestamp <= (SELECT t FROM cut))
   OR (class = 'orphan' AND modified_at <= (SELECT t FROM cut))"""

_VALID_CORRECTIONS = """once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY correction_id) AS k
                          FROM standing_corrections) WHERE k = 1),
valid AS (
  SELECT o.* FROM once o
  WHERE o.team IN (SELECT team FROM league_standings) AND o.year BETWEEN 2000 AND 2016
    AND (o.new_position IS NULL OR regexp_full_match(o.new_position, '[1-9]|1[0-9]|20')))"""

APPLY_STANDING_CORRECTIONS = f"""WITH {_VALID_CORRECTIONS},
w AS (SELECT * FROM (SELECT team, year, new_position,
                            row_number() OVER (PARTITION BY team, year ORDER BY issued_at DESC, correction_id DESC) AS wk
                     FROM valid) WHERE wk = 1)
SELECT s.team, {", ".join(
    f"CASE WHEN EXISTS (SELECT 1 FROM w WHERE w.team = s.team AND w.year = {y}) "
    f"THEN (SELECT new_position FROM w WHERE w.team = s.team AND w.year = {y}) ELSE s.pos_{y} END AS pos_{y}"
    for y in YEARS)}, s.div
FROM league_standings s"""

STANDINGS_CELL_HISTORY = f"""WITH {_VALID_CORRECTIONS}, {STANDINGS_LONG_CTE},
cells AS (SELECT team, year, CASE WHEN count(DISTINCT cell) = 1 AND count(*) = count(cell) THEN max(cell) END AS cell
          FROM standings_long GROUP BY 1, 2),
h AS (SELECT v.team, v.year, v.correction_id, v.issued_at,
             CASE WHEN row_number() OVER w = 1 THEN c.cell ELSE lag(v.new_position) OVER w END AS old_position,
             v.new_position
      FROM valid v LEFT JOIN cells c ON v.team = c.team AND v.year = c.year
      WINDOW w AS (PARTITION BY v.team, v.year ORDER BY v.issued_at, v.correction_id))
SELECT *, new_position IS DISTINCT FROM old_position AS applied FROM h"""

APPROX_DISTINCT_TEAMS_EXACT = """SELECT div, count(DISTINCT t) AS teams FROM (
  SELECT div, home_team AS t FROM match_results UNION ALL SELECT div, away_team FROM match_results) GROUP BY div"""

ARRIVALS_PER_HOUR = """SELECT div, date_trunc('hour', received_at) AS window_start,
       date_trunc('hour', received_at) + INTERVAL 1 HOUR AS window_end, count(*) AS lines
FROM match_results GROUP BY 1, 2, 3"""

RESEND_SCORE_CHANGES = """WITH d AS (
  SELECT *,
         row_number() OVER (PARTITION BY div, match_date, home_team, away_team
                            ORDER BY received_at, source_file, fthg NULLS FIRST, ftag NULLS FIRST) AS up,
         row_number() OVER (PARTITION BY div, match_date, home_team, away_team
                            ORDER BY received_at DESC, source_file DESC, fthg DESC NULLS LAST, ftag DESC NULLS LAST) AS down
  FROM match_results
  WHERE div IS NOT NULL AND match_date IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL),
g AS (
  SELECT div, match_date, home_team, away_team, count(*) AS deliveries,
         count(DISTINCT coalesce(fthg, chr(1)) || chr(0) || coalesce(ftag, chr(1))) AS scores,
         max(fthg) FILTER (WHERE up = 1) AS first_fthg, max(ftag) FILTER (WHERE up = 1) AS first_ftag,
         max(fthg) FILTER (WHERE down = 1) AS latest_fthg, max(ftag) FILTER (WHERE down = 1) AS latest_ftag,
         max(received_at) FILTER (WHERE up = 1) AS first_received_at,
         max(received_at) FILTER (WHERE down = 1) AS latest_received_at
  FROM d GROUP BY 1, 2, 3, 4)
SELECT div, match_date, home_team, away_team, deliveries, first_fthg, first_ftag, latest_fthg, latest_ftag,
       first_received_at, latest_received_at
FROM g WHERE scores > 1"""

LEAGUE_SIZE_CHECK = f"""WITH {LEAGUE_TABLE_CTE}, {STANDINGS_LONG_CTE},
c AS (SELECT div, season, count(DISTINCT team) AS n FROM league WHERE season BETWEEN 2000 AND 2016 GROUP BY 1, 2),
p AS (SELECT div, year AS season, count(DISTINCT team) AS n FROM standings_long WHERE cell IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(c.div, p.div) AS div, coalesce(c.season, p.season) AS season,
       coalesce(c.n, 0) AS computed_clubs, coalesce(p.n, 0) AS published_clubs,
       coalesce(c.n, 0) - coalesce(p.n, 0) AS difference
FROM c FULL JOIN p ON c.div = p.div AND c.season = p.season"""

TEAM_STATISTICS_RECONCILIATION = f"""WITH entries AS (
  SELECT year({day('match_date')}) AS y, home_team AS team, true AS home, {lenient('fthg')} AS g FROM match_results
  UNION ALL
  SELECT year({day('match_date')}), away_team, false, {lenient('ftag')} FROM match_results),
clubs AS (SELECT y, team, bool_or(home) AND bool_or(NOT home) AS both_sides,
                 sum(g) FILTER (home) + sum(g) FILTER (NOT home) AS total FROM entries GROUP BY 1, 2),
judged AS (
  SELECT e.y, e.g, CASE WHEN e.y IS NULL THEN 'no_year' WHEN e.team IS NULL THEN 'no_team'
                        WHEN NOT both_sides THEN 'one_side_only'
                        WHEN e.y NOT BETWEEN 2000 AND 2016 OR e.team NOT IN (SELECT team FROM league_standings) THEN 'no_standing'
                        WHEN total IS NULL THEN 'unknown_total' ELSE 'kept' END AS fate
  FROM entries e JOIN clubs c ON e.y IS NOT DISTINCT FROM c.y AND e.team IS NOT DISTINCT FROM c.team)
SELECT CAST(y AS INTEGER) AS match_year_date, fate, count(*) AS entries, CAST(coalesce(sum(g), 0) AS BIGINT) AS goals
FROM judged GROUP BY 1, 2"""

TABLE_BEFORE_EACH_MATCH = f"""WITH {CLEAN_CTE}, {_APPEARANCES},
games AS (SELECT * FROM clean WHERE div <> 'INT0'),
days AS (SELECT DISTINCT div, season, match_date FROM games),
sums AS (
  SELECT d.div, d.season, d.match_date, a.team, count(*) AS played, CAST(sum(a.points) AS BIGINT) AS points,
         sum(a.gf) AS gf, sum(a.ga) AS ga
  FROM days d JOIN pointed a ON a.div = d.div AND a.season = d.season AND a.match_date < d.match_date GROUP BY 1, 2, 3, 4),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY div, season, match_date ORDER BY points DESC, gf - ga DESC, gf DESC) AS INTEGER)
                     AS position FROM sums)
SELECT g.div, g.season, g.match_date, g.home_team, g.away_team,
       coalesce(h.played, 0) AS home_played, coalesce(h.points, 0) AS home_points, h.position AS home_position,
       coalesce(a.played, 0) AS away_played, coalesce(a.points, 0) AS away_points, a.position AS away_position
FROM games g
LEFT JOIN ranked h ON h.div = g.div AND h.season = g.season AND h.match_date = g.match_date AND h.team = g.home_team
LEFT JOIN ranked a ON a.div = g.div AND a.season = g.season AND a.match_date = g.match_date AND a.team = g.away_team"""

STANDINGS_KNOWN_AT_MATCH = f"""WITH {CLEAN_CTE}, {_VALID_CORRECTIONS}, {STANDINGS_LONG_CTE},
cells AS (SELECT team, year, CASE WHEN count(DISTINCT cell) = 1 AND count(cell) = count(*) THEN max(cell) END AS cell
          FROM standings_long GROUP BY 1, 2),
games AS (SELECT *, row_number() OVER () AS game FROM clean),
sides AS (SELECT game, 'home' AS side, home_team AS team, season - 1 AS year, match_date FROM games
          UNION ALL SELECT game, 'away', away_team, season - 1, match_date FROM games),
latest_known AS (
  SELECT game, side, max(struct_pack(t := issued_at, id := correction_id)) AS k, arg_max(struct_pack(p := new_position),
         struct_pack(t := issued_at, id := correction_id)) AS v
  FROM sides JOIN valid USING (team, year) WHERE issued_at < match_date GROUP BY 1, 2),
places AS (SELECT s.game, s.side, CASE WHEN l.k IS NOT NULL THEN l.v.p ELSE c.cell END AS place
           FROM sides s LEFT JOIN latest_known l USING (game, side) LEFT JOIN cells c ON c.team = s.team AND c.year = s.year)
SELECT div, season, match_date, home_team, away_team, h.place AS home_last_place, a.place AS away_last_place
FROM games g JOIN places h ON h.game = g.game AND h.side = 'home' JOIN places a ON a.game = g.game AND a.side = 'away'"""

RESEND_PAIRS = """SELECT d.div, d.match_date, d.home_team, d.away_team, d.received_at AS delivered_at, r.received_at AS resent_at,
       d.fthg AS old_fthg, d.ftag AS old_ftag, r.fthg AS new_fthg, r.ftag AS new_ftag
FROM match_results d JOIN match_results r USING (div, match_date, home_team, away_team)
WHERE NOT suffix(d.source_file, '_resend.csv') AND suffix(r.source_file, '_resend.csv')
  AND r.received_at > d.received_at AND r.received_at <= d.received_at + INTERVAL 2160 HOUR"""

DELIVERY_BURSTS = """WITH spaced AS (
  SELECT div, received_at, coalesce(received_at > lag(received_at) OVER (PARTITION BY div ORDER BY received_at)
         + INTERVAL 24 HOUR, true) AS starts FROM match_results),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY div ORDER BY received_at) AS burst FROM spaced)
SELECT div, min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS lines
FROM numbered GROUP BY div, burst"""

_FEED_TEXTS = {c: "strftime(received_at, '%Y-%m-%d %H:%M:%S.%f')" if c == "received_at" else c for c in FEED_COLUMNS}
FEED_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, coalesce(sum(n) FILTER (v IS NULL), 0) AS nulls, coalesce(sum(n) FILTER (v = ''), 0) AS empty,
       coalesce(sum(n) FILTER (regexp_full_match(v, '[0-9]+([.][0-9]+)?')), 0) AS numbers, count(v) AS distinct_values,
       first(v ORDER BY v IS NULL, n DESC, v) AS most_common, coalesce(max(n) FILTER (v IS NOT NULL), 0) AS most_common_rows,
       CAST(max(length(v)) AS INTEGER) AS max_length
FROM (SELECT {text} AS v, count(*) AS n FROM match_results GROUP BY 1)"""
    for name, text in _FEED_TEXTS.items()
)

_IN_TIME = f"""WITH match_results AS (SELECT * FROM main.match_results
  WHERE received_at < make_date(CAST({season(day('match_date'))} + 1 AS INTEGER), 7, 1)), """
RESTATED_LEAGUE_TABLES = f"""SELECT n.div, n.season, n.team, coalesce(t.played, 0) AS played_then, coalesce(t.points, 0) AS points_then,
       t.position AS position_then, n.played AS played_now, n.points AS points_now, n.position AS position_now
FROM ({LEAGUE_TABLE_BY_SEASON}) n LEFT JOIN ({LEAGUE_TABLE_BY_SEASON.replace("WITH ", _IN_TIME, 1)}) t
  ON n.div = t.div AND n.season = t.season AND n.team = t.team"""

TABLE_VERSION_CHANGES = f"""WITH versions AS (
  SELECT *, 1 AS sign FROM ({APPLY_STANDING_CORRECTIONS}) UNION ALL BY NAME SELECT *, -1 AS sign FROM league_standings),
counts AS (SELECT * EXCLUDE (sign), sum(sign) AS copies FROM versions GROUP BY ALL)
SELECT CASE WHEN copies > 0 THEN 'added' ELSE 'removed' END AS change, abs(copies) AS copies, * EXCLUDE (copies)
FROM counts WHERE copies <> 0"""

_PLACES = {y: (f"min(place) FILTER (year = {y})", f"min(position) FILTER (year = {y})") for y in YEARS}
COMPLETE_STANDINGS = f"""WITH {LEAGUE_TABLE_CTE}, {STANDINGS_LONG_CTE},
cells AS (SELECT div, team, year, CASE WHEN {digits('cell')} BETWEEN 1 AND 20 THEN {digits('cell')} END AS place, NULL AS position
          FROM standings_long
          UNION ALL SELECT div, team, season, NULL, position FROM league WHERE season BETWEEN 2000 AND 2016)
SELECT div, team, {", ".join(f"CAST(coalesce({a}, {b}) AS INTEGER) AS pos_{y}" for y, (a, b) in _PLACES.items())},
       CAST({" + ".join(f"CAST({a} IS NULL AND {b} IS NOT NULL AS INTEGER)" for a, b in _PLACES.values())} AS INTEGER) AS filled
FROM cells GROUP BY 1, 2"""

RESTORABLE_VERSIONS = f"""WITH {_LIVES},
counts AS (
  SELECT v.table_path, v.version, count(l.path) AS files, count(l.path) FILTER (s.path IS NULL) AS missing_files
  FROM (SELECT DISTINCT table_path, version FROM table_log) v
  LEFT JOIN lives l ON l.table_path = v.table_path AND l.add_version <= v.version
    AND (l.remove_version IS NULL OR l.remove_version > v.version)
  LEFT JOIN (SELECT DISTINCT path FROM storage_listing) s ON s.path = l.full_path GROUP BY 1, 2)
SELECT *, missing_files = 0 AS restorable FROM counts"""

# Every match of the warehouse without its ids, which may be any numbers.
WAREHOUSE_MATCHES = f"""WITH {CHECKED_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY div, match_day, home_team, away_team ORDER BY {_TIE_ORDER}) AS rn
  FROM checked WHERE r = '' AND div IS NOT NULL)
SELECT div, {season('match_day')} AS season, match_day AS match_date, home_team, away_team, home_goals, away_goals
FROM ranked WHERE rn = 1"""

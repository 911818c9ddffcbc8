"""League analyses over clean fixtures (see ``feed.clean_fixtures``).

All of these are aggregations and windows over bounded groups: a league
season, a pair of clubs, a scoreline, a referee. Aggregates are combined on
the map side before their shuffle, so a club or league holding a large share
of the feed does not concentrate its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.text import col, day_first_date, digits_int, plain_price, season_of
from pitchlake.operators.feed import clean_fixtures
from pitchlake.plans.workspace import materialize

INVITATIONAL = "INT0"

# Bookmakers of the feed and the column prefix of their home/draw/away prices.
BOOKMAKERS = (
    ("B365", "b365"),
    ("BW", "bw"),
    ("IW", "iw"),
    ("LB", "lb"),
    ("PS", "ps"),
    ("WH", "wh"),
    ("VC", "vc"),
)


def appearances(fixtures: DataFrame) -> DataFrame:
    """Two rows per fixture, one per club: its goals, the opponent's, side and points."""
    hg, ag = F.col("home_goals"), F.col("away_goals")
    sides = F.array(
        F.struct(
            F.col("home_team").alias("team"),
            F.col("away_team").alias("opponent"),
            F.lit("H").alias("side"),
            hg.alias("goals_for"),
            ag.alias("goals_against"),
        ),
        F.struct(
            F.col("away_team").alias("team"),
            F.col("home_team").alias("opponent"),
            F.lit("A").alias("side"),
            ag.alias("goals_for"),
            hg.alias("goals_against"),
        ),
    )
    rows = fixtures.select("div", "season", "match_date", F.inline(sides))
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return rows.withColumn(
        "points", F.when(gf > ga, 3).when(gf == ga, 1).when(gf < ga, 0).cast("int")
    )


def league_table_by_season(fixtures: DataFrame, exclude_invitational: bool = True) -> DataFrame:
    """Played, won, drawn, lost, goals, points and position per league season and club.

    Position ranks by points, goal difference and goals scored, all
    descending; equal clubs share the best place and the next place skips.
    """
    if exclude_invitational:
        fixtures = fixtures.where(F.col("div") != INVITATIONAL)
    gf, ga = F.col("goals_for"), F.col("goals_against")
    table = (
        appearances(fixtures)
        .groupBy("div", "season", "team")
        .agg(
            F.count(F.lit(1)).alias("played"),
            F.count(F.when(gf > ga, 1)).alias("won"),
            F.count(F.when(gf == ga, 1)).alias("drawn"),
            F.count(F.when(gf < ga, 1)).alias("lost"),
            F.sum(gf).cast("bigint").alias("goals_for"),
            F.sum(ga).cast("bigint").alias("goals_against"),
        )
        .withColumn("points", (3 * F.col("won") + F.col("drawn")).cast("bigint"))
    )
    order = Window.partitionBy("div", "season").orderBy(
        F.col("points").desc(),
        (F.col("goals_for") - F.col("goals_against")).desc(),
        F.col("goals_for").desc(),
    )
    return table.withColumn("position", F.rank().over(order).cast("int")).select(
        "div", "season", "team", "played", "won", "drawn", "lost",
        "goals_for", "goals_against", "points", "position",
    )


def restated_league_tables(matches: DataFrame) -> DataFrame:
    """League tables as known at the end of each season beside those known now.

    ``matches`` is the raw feed. What arrived before July after a season counts as
    known then, so an earlier delivery counts where a resend came later. A club that
    was missing then has played nothing and has no position.
    """
    season = season_of(day_first_date("match_date"))
    in_time = F.col("received_at") < F.make_date(season + 1, F.lit(7), F.lit(1)).cast("timestamp_ntz")
    key = ["div", "season", "team"]

    def table(lines: DataFrame, ending: str) -> DataFrame:
        return league_table_by_season(clean_fixtures(lines)).select(
            *key, *[F.col(c).alias(f"{c}_{ending}") for c in ("played", "points", "position")]
        )

    both = table(matches, "now").join(table(matches.where(in_time), "then"), key, "left")
    counts = [F.coalesce(f"{c}_then", F.lit(0)).alias(f"{c}_then") for c in ("played", "points")]
    return both.select(*key, *counts, "position_then", "played_now", "points_now", "position_now")


def table_before_each_match(fixtures: DataFrame) -> DataFrame:
    """Played, points and position of both clubs before each match's day.

    The table before a day holds the matches of its league season on earlier
    days. Clubs are ranked as in ``league_table_by_season``, among those that have
    played; a club that has not has no position. Running totals are taken per
    club over the season's match days, so there are as many rows as clubs times
    days, and every group is bounded by the calendar and the clubs of one league.
    """
    games = fixtures.where(F.col("div") != INVITATIONAL)
    season = ["div", "season"]
    gf, ga = F.col("goals_for"), F.col("goals_against")
    daily = appearances(games).groupBy(*season, "team", "match_date").agg(
        F.count(F.lit(1)).alias("played"), F.sum("points").alias("points"), F.sum(gf).alias("goals_for"), F.sum(ga).alias("goals_against")
    )
    # Every club on every match day of its season, with what it had before that day.
    days = games.select(*season, "match_date").distinct()
    every = days.join(daily.select(*season, "team").distinct(), season).join(daily, [*season, "team", "match_date"], "left")
    earlier = Window.partitionBy(*season, "team").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    totals = {c: F.sum(c).over(earlier) for c in ("played", "points", "goals_for", "goals_against")}
    standing = every.withColumns(totals).where("played > 0")
    order = Window.partitionBy(*season, "match_date").orderBy(
        F.col("points").desc(), (F.col("goals_for") - F.col("goals_against")).desc(), F.col("goals_for").desc()
    )
    standing = standing.select(*season, "match_date", "team", "played", "points", F.rank().over(order).cast("int").alias("position"))
    out = games.select(*season, "match_date", "home_team", "away_team")
    for side in ("home", "away"):
        own = standing.select(
            *season,
            "match_date",
            F.col("team").alias(f"{side}_team"),
            *[F.col(c).alias(f"{side}_{c}") for c in ("played", "points", "position")],
        )
        out = out.join(own, [*season, "match_date", f"{side}_team"], "left")
    counts = {f"{side}_{c}": F.coalesce(f"{side}_{c}", F.lit(0)) for side in ("home", "away") for c in ("played", "points")}
    return out.withColumns(counts).select(
        *season, "match_date", "home_team", "away_team",
        "home_played", "home_points", "home_position", "away_played", "away_points", "away_position",
    )


def head_to_head_record(fixtures: DataFrame) -> DataFrame:
    """Meetings, wins, draws and goals for every pair of clubs that met.

    ``club_a`` is the smaller name in code-point order, whoever was at home.
    """
    h, a = F.col("home_team"), F.col("away_team")
    hg, ag = F.col("home_goals"), F.col("away_goals")
    home_is_a = h < a
    a_goals = F.when(home_is_a, hg).otherwise(ag)
    b_goals = F.when(home_is_a, ag).otherwise(hg)
    return (
        fixtures.select(
            F.least(h, a).alias("club_a"),
            F.greatest(h, a).alias("club_b"),
            a_goals.alias("ga"),
            b_goals.alias("gb"),
        )
        .groupBy("club_a", "club_b")
        .agg(
            F.count(F.lit(1)).alias("meetings"),
            F.count(F.when(F.col("ga") > F.col("gb"), 1)).alias("a_wins"),
            F.count(F.when(F.col("ga") < F.col("gb"), 1)).alias("b_wins"),
            F.count(F.when(F.col("ga") == F.col("gb"), 1)).alias("draws"),
            F.sum("ga").cast("bigint").alias("a_goals"),
            F.sum("gb").cast("bigint").alias("b_goals"),
        )
    )


def home_advantage_by_division(fixtures: DataFrame) -> DataFrame:
    """Home win, draw and away win shares and mean goals per league season."""
    hg, ag = F.col("home_goals"), F.col("away_goals")
    n = F.count(F.lit(1))
    return fixtures.groupBy("div", "season").agg(
        n.alias("matches"),
        (F.count(F.when(hg > ag, 1)) / n).alias("home_win_share"),
        (F.count(F.when(hg == ag, 1)) / n).alias("draw_share"),
        (F.count(F.when(hg < ag, 1)) / n).alias("away_win_share"),
        F.avg(hg).alias("mean_home_goals"),
        F.avg(ag).alias("mean_away_goals"),
    )


def over_under_rate(fixtures: DataFrame) -> DataFrame:
    """Share of matches with three or more goals against the priced probability.

    The implied probability of over 2.5 goals uses the average over and under
    prices, with the bookmakers' margin removed.
    """
    over, under = plain_price("bbav_over_2_5"), plain_price("bbav_under_2_5")
    implied = (1 / over) / (1 / over + 1 / under)
    goals = F.col("home_goals").cast("bigint") + F.col("away_goals")
    n = F.count(F.lit(1))
    return fixtures.groupBy("div", "season").agg(
        n.alias("matches"),
        (F.count(F.when(goals >= 3, 1)) / n).alias("over_share"),
        F.count(implied).alias("priced_matches"),
        F.avg(implied).alias("implied_over"),
    )


def implied_home_probability(prefix_h: str, prefix_d: str, prefix_a: str) -> F.Column:
    """Margin-free implied home-win probability from three prices, NULL if unpriced."""
    h, d, a = plain_price(prefix_h), plain_price(prefix_d), plain_price(prefix_a)
    return (1 / h) / (1 / h + 1 / d + 1 / a)


def odds_implied_calibration(fixtures: DataFrame) -> DataFrame:
    """Implied home-win probability deciles against the observed home-win share."""
    p = implied_home_probability("bbavh", "bbavd", "bbava")
    priced = fixtures.select(
        p.alias("p"), (F.col("home_goals") > F.col("away_goals")).alias("home_win")
    ).where(F.col("p").isNotNull())
    return (
        priced.withColumn("bucket", F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int"))
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.avg("p").alias("mean_implied"),
            F.avg(F.col("home_win").cast("double")).alias("home_win_share"),
        )
    )


# A club's appearances are ordered by match day, then league, opponent, home
# before away, and (for one match delivered with two spellings of its date)
# goals scored, then conceded. Order-dependent results are computed without
# a window over a whole club, since one club can hold a large share of all
# matches:
#
# * windows over appearances run per (club, day);
# * only small per-day summaries (appearances, losses, the last few points)
#   go through a window per club, whose length is bounded by the calendar;
# * the summaries are joined back on (club, day), which spreads a busy club's
#   appearances over many tasks.
#
# The appearances feed both the day summaries and the join, so they are
# written once as a table under the session's checkpoint directory rather
# than recomputed from the feed for each side.
_WITHIN_DAY = ("div", "opponent", "side_rank", "goals_for", "goals_against")


def _ordered_appearances(fixtures: DataFrame, span: int = 5) -> DataFrame:
    """Appearances with their position ``r`` in the club's day and within-day windows."""
    a = appearances(fixtures).withColumn("side_rank", F.when(F.col("side") == "H", 0).otherwise(1))
    day = Window.partitionBy("team", "match_date")
    within = day.orderBy(*_WITHIN_DAY)
    prev = within.rowsBetween(-span, -1)
    lost = F.coalesce(F.col("points") == 0, F.lit(False)).cast("int")
    ordered = a.select(
        "team",
        "match_date",
        "div",
        "opponent",
        "side",
        "points",
        lost.alias("lost"),
        F.row_number().over(within).alias("r"),
        F.count(F.lit(1)).over(day).alias("day_size"),
        F.coalesce(F.sum(lost).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("losses_earlier_today"),
        F.coalesce(F.sum("points").over(prev), F.lit(0)).alias("local_points"),
        F.count("points").over(prev).alias("local_matches"),
    )
    return materialize(ordered, "appearances")


def _club_days(a: DataFrame, span: int = 5) -> DataFrame:
    """Per (club, day): appearances and losses on earlier days, and the last ``span`` earlier points."""
    days = a.groupBy("team", "match_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("lost").alias("day_losses"),
        F.sort_array(
            F.collect_list(F.when(F.col("r") > F.col("day_size") - span, F.struct("r", "points")))
        ).alias("tail"),
    )
    by_club = Window.partitionBy("team").orderBy("match_date")
    upto = by_club.rowsBetween(Window.unboundedPreceding, -1)
    recent = F.flatten(F.collect_list(F.col("tail.points")).over(by_club.rowsBetween(-span, -1)))
    return days.select(
        "team",
        "match_date",
        F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("before"),
        F.coalesce(F.sum("day_losses").over(upto), F.lit(0)).alias("losses_before"),
        F.slice(recent, F.greatest(F.size(recent) - span + 1, F.lit(1)), span).alias("carry"),
    )


def team_form_rolling(fixtures: DataFrame, span: int = 5) -> DataFrame:
    """Per club and appearance: points taken over its previous ``span`` appearances.

    Appearances earlier the same day come from a sliding window; the rest
    are the last points of earlier days, carried in per (club, day).
    """
    a = _ordered_appearances(fixtures, span)
    rows = a.join(_club_days(a, span), ["team", "match_date"])
    need = F.greatest(F.lit(span) - (F.col("r") - 1), F.lit(0))
    carry = F.col("carry")
    part = F.when(
        need > 0, F.slice(carry, F.greatest(F.size(carry) - need + 1, F.lit(1)), need)
    ).otherwise(F.array().cast("array<int>"))
    return rows.withColumn("part", part).select(
        "team",
        "match_date",
        "div",
        "opponent",
        "side",
        "points",
        (F.col("local_points") + F.aggregate("part", F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0))))
        .cast("bigint").alias("form_points"),
        (F.col("local_matches") + F.size(F.filter("part", lambda x: x.isNotNull()))).cast("int").alias("form_matches"),
    )


def longest_unbeaten_run(fixtures: DataFrame) -> DataFrame:
    """Longest run of appearances without defeat per club, with its first and last day.

    Runs are islands between losses: an appearance's run is the number of
    losses up to and including it (earlier days' count plus losses earlier
    that day). Runs are measured by an aggregate, combined on the map side,
    and the longest, earliest on ties, is kept per club. A loss opens the run
    after it and joins that group with length 0, so a club that lost every
    match still gets a row.
    """
    a = _ordered_appearances(fixtures)
    seq = a.join(_club_days(a), ["team", "match_date"]).select(
        "team",
        "match_date",
        (F.col("lost") == 1).alias("lost"),
        (F.col("before") + F.col("r")).alias("seq"),
        (F.col("losses_before") + F.col("losses_earlier_today") + F.col("lost")).alias("run"),
    )
    ok = ~F.col("lost")
    runs = seq.groupBy("team", "run").agg(
        F.count(F.when(ok, 1)).alias("length"),
        F.min(F.when(ok, F.col("seq"))).alias("first_seq"),
        F.min_by(F.when(ok, F.col("match_date")), F.when(ok, F.col("seq"))).alias("run_start"),
        F.max_by(F.when(ok, F.col("match_date")), F.when(ok, F.col("seq"))).alias("run_end"),
    )
    best = runs.groupBy("team").agg(
        F.max(F.struct(F.col("length"), -F.col("first_seq"), "run_start", "run_end")).alias("b")
    )
    return best.select(
        "team",
        F.col("b.length").cast("bigint").alias("longest_unbeaten"),
        F.when(F.col("b.length") > 0, F.col("b.run_start")).alias("run_start"),
        F.when(F.col("b.length") > 0, F.col("b.run_end")).alias("run_end"),
    )


def top_scoring_teams_per_year(statistics: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` highest-scoring clubs per year, ties at the cut kept."""
    totals = (
        statistics.select("team", "match_year_date", "total_goals")
        .where(F.col("total_goals").isNotNull())
        .groupBy("match_year_date", "team")
        .agg(F.max("total_goals").alias("total_goals"))
    )
    order = Window.partitionBy("match_year_date").orderBy(F.col("total_goals").desc())
    return (
        totals.withColumn("rank", F.rank().over(order).cast("int"))
        .where(F.col("rank") <= top)
        .select("match_year_date", "team", "total_goals", "rank")
    )


def scoreline_distribution(fixtures: DataFrame) -> DataFrame:
    """How often each full-time score occurs per league, and its share of the league."""
    counts = fixtures.groupBy("div", "home_goals", "away_goals").agg(
        F.count(F.lit(1)).alias("matches")
    )
    per_div = Window.partitionBy("div")
    return counts.withColumn("share", F.col("matches") / F.sum("matches").over(per_div))


def referee_name(text: Column) -> Column:
    """A referee's name as it is compared: trimmed and in lower case."""
    return F.lower(F.trim(text))


def most_frequent_referee(matches: DataFrame) -> str | None:
    """The referee with the most lines, as compared; of equally frequent ones, the smaller name."""
    names = matches.select(referee_name(col("referee")).alias("name")).where("name <> ''")
    top = names.groupBy("name").count().orderBy(F.desc("count"), "name").first()
    return top and top["name"]


def referee_discipline(fixtures: DataFrame, max_name_length: int = 100) -> DataFrame:
    """Matches and mean yellow and red cards per referee (names trimmed, lower-cased)."""
    ref = referee_name(col("referee"))
    yellow = digits_int("home_yellows").cast("bigint") + digits_int("away_yellows")
    red = digits_int("home_reds").cast("bigint") + digits_int("away_reds")
    return (
        fixtures.select(ref.alias("referee"), yellow.alias("y"), red.alias("r"))
        .where(
            F.col("referee").isNotNull()
            & (F.col("referee") != "")
            & (F.length("referee") <= max_name_length)
        )
        .groupBy("referee")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.avg("y").alias("mean_yellow"),
            F.avg("r").alias("mean_red"),
        )
    )


def goals_rollup_by_division_year(fixtures: DataFrame) -> DataFrame:
    """Matches and goals per league and year, per league, and in total (ROLLUP)."""
    return (
        fixtures.select(
            "div",
            F.year("match_date").alias("year"),
            (F.col("home_goals").cast("bigint") + F.col("away_goals")).alias("goals"),
        )
        .rollup("div", "year")
        .agg(F.count(F.lit(1)).alias("matches"), F.sum("goals").cast("bigint").alias("goals"))
    )


def bookmaker_margin_by_season(fixtures: DataFrame) -> DataFrame:
    """Mean overround of home/draw/away prices per bookmaker and season."""
    books = F.array(
        *[
            F.struct(
                F.lit(name).alias("bookmaker"),
                (
                    1 / plain_price(f"{p}h") + 1 / plain_price(f"{p}d") + 1 / plain_price(f"{p}a") - 1
                ).alias("overround"),
            )
            for name, p in BOOKMAKERS
        ]
    )
    return (
        fixtures.select("season", F.inline(books))
        .where(F.col("overround").isNotNull())
        .groupBy("bookmaker", "season")
        .agg(F.count(F.lit(1)).alias("priced_matches"), F.avg("overround").alias("mean_overround"))
    )

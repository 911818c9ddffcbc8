"""Held-out quality of the price models against the bookmakers' own probabilities."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pitchlake.functions.text import plain_price
from pitchlake.operators import feed, models
from pitchlake.sources.files import read_table


def _log_loss(pairs):
    return sum(-math.log(max(p, 1e-15)) for p in pairs) / len(pairs)


def test_outcome_model_is_no_worse_than_implied_prices(spark, data_dir):
    fx = feed.clean_fixtures(read_table(spark, f"{data_dir}/sf0.01", "match_results"), ["b365h", "b365d", "b365a"])
    pred = models.outcome_from_odds_model(fx)
    h, d, a = plain_price("b365h"), plain_price("b365d"), plain_price("b365a")
    t = 1 / h + 1 / d + 1 / a
    joined = pred.join(
        fx.select(*models.KEY, "home_goals", "away_goals", ((1 / h) / t).alias("ih"), ((1 / d) / t).alias("id"),
                  ((1 / a) / t).alias("ia")),
        list(models.KEY),
    ).where(F.col("home_goals").isNotNull()).collect()
    assert joined
    ours, theirs = [], []
    for r in joined:
        assert abs(r.p_home + r.p_draw + r.p_away - 1) < 1e-6
        k = 0 if r.home_goals > r.away_goals else 1 if r.home_goals == r.away_goals else 2
        ours.append((r.p_home, r.p_draw, r.p_away)[k])
        theirs.append((r.ih, r.id, r.ia)[k])
    assert _log_loss(ours) <= _log_loss(theirs) + 0.01


def test_over_under_model_is_no_worse_than_implied_prices(spark, data_dir):
    fx = feed.clean_fixtures(read_table(spark, f"{data_dir}/sf0.01", "match_results"), ["bbav_over_2_5", "bbav_under_2_5"])
    pred = models.over_under_classifier(fx)
    o, u = plain_price("bbav_over_2_5"), plain_price("bbav_under_2_5")
    joined = pred.join(
        fx.select(*models.KEY, "home_goals", "away_goals", ((1 / o) / (1 / o + 1 / u)).alias("imp")), list(models.KEY)
    ).where(F.col("home_goals").isNotNull()).collect()
    assert joined
    ours, theirs = [], []
    for r in joined:
        over = r.home_goals + r.away_goals >= 3
        assert 0 <= r.p_over <= 1
        ours.append(r.p_over if over else 1 - r.p_over)
        theirs.append(r.imp if over else 1 - r.imp)
    assert _log_loss(ours) <= _log_loss(theirs) + 0.01

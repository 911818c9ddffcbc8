"""Prediction models on pre-match prices, trained and scored with Spark MLlib.

Features come only from prices published before kick-off; goals and result
letters of the same match are used only as labels. Training runs as
distributed L-BFGS over the training seasons; scoring is a plain projection.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.text import plain_price
from pitchlake.plans.workspace import materialize

TRAIN_LAST_SEASON = 2012
TEST_SEASONS = (2013, 2016)
KEY = ("div", "match_date", "home_team", "away_team")


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    train = df.where(F.col("season") <= TRAIN_LAST_SEASON)
    test = df.where(F.col("season").between(*TEST_SEASONS))
    return train, test


def outcome_from_odds_model(fixtures: DataFrame) -> DataFrame:
    """Home win, draw and away win probabilities for held-out seasons.

    Features: the log of the margin-free B365 implied probabilities. A
    multinomial logistic regression learns how far those prices are off
    (for example the favourite-longshot bias) on the training seasons.
    """
    h, d, a = plain_price("b365h"), plain_price("b365d"), plain_price("b365a")
    total = 1 / h + 1 / d + 1 / a
    hg, ag = F.col("home_goals"), F.col("away_goals")
    rows = fixtures.select(
        *KEY,
        "season",
        F.log((1 / h) / total).alias("lp_home"),
        F.log((1 / d) / total).alias("lp_draw"),
        F.log((1 / a) / total).alias("lp_away"),
        F.when(hg > ag, 0.0).when(hg == ag, 1.0).when(hg < ag, 2.0).alias("label"),
    ).where(F.col("lp_home").isNotNull() & F.col("lp_draw").isNotNull() & F.col("lp_away").isNotNull())
    # Written once: training reads the rows many times and scoring once more.
    rows = materialize(rows, "priced-fixtures")
    features = VectorAssembler(inputCols=["lp_home", "lp_draw", "lp_away"], outputCol="features")
    train, test = _split(features.transform(rows))
    model = LogisticRegression(family="multinomial", maxIter=100, regParam=0.0, tol=1e-6).fit(
        train.where(F.col("label").isNotNull())
    )
    p = vector_to_array(F.col("probability"))
    return model.transform(test).select(
        *KEY, p[0].alias("p_home"), p[1].alias("p_draw"), p[2].alias("p_away")
    )


def over_under_classifier(fixtures: DataFrame) -> DataFrame:
    """Probability of three or more goals for held-out seasons, from over/under prices.

    Feature: the log-odds of the margin-free implied probability from the
    average over and under 2.5 prices; a logistic regression recalibrates it.
    """
    over, under = plain_price("bbav_over_2_5"), plain_price("bbav_under_2_5")
    implied = (1 / over) / (1 / over + 1 / under)
    goals = F.col("home_goals").cast("bigint") + F.col("away_goals")
    rows = fixtures.select(
        *KEY,
        "season",
        F.log(implied / (1 - implied)).alias("logit"),
        F.when(goals >= 3, 1.0).when(goals < 3, 0.0).alias("label"),
    ).where(F.col("logit").isNotNull())
    rows = materialize(rows, "priced-fixtures")
    features = VectorAssembler(inputCols=["logit"], outputCol="features")
    train, test = _split(features.transform(rows))
    model = LogisticRegression(maxIter=100, regParam=0.0, tol=1e-6).fit(
        train.where(F.col("label").isNotNull())
    )
    p = vector_to_array(F.col("probability"))
    return model.transform(test).select(*KEY, p[1].alias("p_over"))

"""Club ratings and graph analyses over clean fixtures.

* Massey least-squares ratings, PageRank and Poisson strengths are solved per
  league season (or season). Spark first reduces the fixtures to sufficient
  statistics per group (normal-equation entries, weighted win edges, or
  goal sums per pairing), so each group handed to numpy is bounded by the
  number of clubs in it, not by the number of matches.
* Connected components use iterative minimum-label propagation, all in Spark
  joins and aggregates, with lineage cut each round by a table written to
  the shared checkpoint folder.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.operators.league import INVITATIONAL
from pitchlake.plans.workspace import materialize

# PageRank damping factor.
DAMPING = 0.85
# Ridge weight of the Poisson model's attack and defence parameters.
POISSON_RIDGE = 0.01


# Connected components -------------------------------------------------------

def _checkpointed(df: DataFrame) -> DataFrame:
    return materialize(df, "components")


def connected_team_components(fixtures: DataFrame) -> DataFrame:
    """Clubs grouped by having played each other: component (smallest name) and size.

    Each round every club takes the smallest label among its own and its
    neighbours', then the label of that label (pointer jumping, which
    shortens chains of labels); rounds stop when no label changes. The
    change flag is computed in the round's own job and each round's labels
    are written as a table in the shared folder, so lineage stays one round
    long.
    """
    pairs = fixtures.select(F.col("home_team").alias("a"), F.col("away_team").alias("b"))
    edges = _checkpointed(
        pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    )
    labels = _checkpointed(
        edges.groupBy(F.col("a").alias("team")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    )
    while True:
        offered = (
            edges.join(labels.withColumnRenamed("team", "b"), "b")
            .groupBy(F.col("a").alias("team"))
            .agg(F.min("label").alias("offered"))
        )
        stepped = labels.join(offered, "team", "left").select(
            "team", "label", F.least("label", F.coalesce("offered", "label")).alias("step")
        )
        jumped = stepped.join(
            labels.select(F.col("team").alias("step"), F.col("label").alias("via")), "step", "left"
        )
        updated = _checkpointed(
            jumped.select(
                "team",
                F.least("step", F.coalesce("via", "step")).alias("new"),
                "label",
            ).select("team", F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("changed"))
        )
        labels = updated.select("team", "label")
        if updated.where(F.col("changed")).isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        "team", F.col("label").alias("component"), F.col("size").cast("bigint")
    )


# Massey -------------------------------------------------------------------------

MASSEY_SCHEMA = T.StructType(
    [
        T.StructField("div", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("home_advantage", T.DoubleType()),
    ]
)

_HOME = "\u0000home"  # name of the home-advantage unknown; sorts before any club name


def _massey_solve(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    names = sorted(set(pdf["i"]) | set(pdf["j"]))
    idx = {n: k for k, n in enumerate(names)}
    m = np.zeros((len(names), len(names)))
    v = np.zeros(len(names))
    for i, j, a, b in zip(pdf["i"], pdf["j"], pdf["a"], pdf["b"]):
        m[idx[i], idx[j]] += a
        if i == j:
            v[idx[i]] += b
    x = np.linalg.pinv(m, rcond=1e-10) @ v
    h = x[idx[_HOME]]
    clubs = [n for n in names if n != _HOME]
    return pd.DataFrame(
        {
            "div": key[0],
            "season": key[1],
            "team": clubs,
            "rating": [x[idx[c]] for c in clubs],
            "home_advantage": h,
        }
    )


def massey_ratings(fixtures: DataFrame) -> DataFrame:
    """Least-squares ratings per league season with one home advantage per season.

    Each fixture is a row ``r_home - r_away + h = goal difference``. Spark sums
    fixtures per pairing, and the pairings' contributions to the normal equations
    ``XᵀX x = Xᵀy`` per group; the minimum-norm solution is then the pseudo-inverse solution of
    that small system.
    """
    f = (
        fixtures.where(
            (F.col("div") != INVITATIONAL) & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
        )
        .groupBy("div", "season", "home_team", "away_team")
        .agg(
            F.count(F.lit(1)).cast("double").alias("n"),
            F.sum(F.col("home_goals").cast("double") - F.col("away_goals")).alias("y"),
        )
    )
    # Row of X: +1 for home club, -1 for away club, +1 for home advantage.
    coef = F.array(
        F.struct(F.col("home_team").alias("u"), F.lit(1.0).alias("c")),
        F.struct(F.col("away_team").alias("u"), F.lit(-1.0).alias("c")),
        F.struct(F.lit(_HOME).alias("u"), F.lit(1.0).alias("c")),
    )
    rows = f.select("div", "season", "n", "y", coef.alias("x"))
    cells = rows.select(
        "div", "season", "n", "y",
        F.explode("x").alias("p"),
        F.col("x").alias("x2"),
    ).select("div", "season", "n", "y", F.col("p.u").alias("i"), F.col("p.c").alias("ci"), F.explode("x2").alias("q"))
    entries = cells.select(
        "div", "season", "i", F.col("q.u").alias("j"),
        (F.col("n") * F.col("ci") * F.col("q.c")).alias("a"),
        F.when(F.col("i") == F.col("q.u"), F.col("ci") * F.col("y")).otherwise(0.0).alias("b"),
    )
    normal = entries.groupBy("div", "season", "i", "j").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    return normal.groupBy("div", "season").applyInPandas(_massey_solve, MASSEY_SCHEMA)


# PageRank ---------------------------------------------------------------------

PAGERANK_SCHEMA = T.StructType(
    [
        T.StructField("div", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("rank", T.DoubleType()),
    ]
)


def _pagerank_solve(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    nodes = sorted(set(pdf["src"]) | set(pdf["dst"]))
    idx = {n: k for k, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t, x in zip(pdf["src"], pdf["dst"], pdf["w"]):
        w[idx[s], idx[t]] += x
    out = w.sum(axis=1)
    # Column-stochastic transition: P[v, u] = w(u, v) / out(u); dangling nodes spread evenly.
    p = np.zeros((n, n))
    for u in range(n):
        if out[u] > 0:
            p[:, u] = w[u, :] / out[u]
        else:
            p[:, u] = 1.0 / n
    rank = np.linalg.solve(np.eye(n) - DAMPING * p, np.full(n, (1 - DAMPING) / n))
    rank = rank / rank.sum()
    return pd.DataFrame({"div": key[0], "season": key[1], "team": nodes, "rank": rank})


def team_pagerank(fixtures: DataFrame) -> DataFrame:
    """PageRank per league season on loser -> winner edges (draws: half both ways).

    Edge weights are summed in Spark; each group's stationary vector is the
    exact solution of ``(I - d P) r = (1 - d) / N``. Every club of a fixture
    is the source or target of one of its edges, so the edges give the nodes.
    """
    f = fixtures.where(
        (F.col("div") != INVITATIONAL) & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    )
    h, a, hg, ag = F.col("home_team"), F.col("away_team"), F.col("home_goals"), F.col("away_goals")
    edges = F.array(
        F.struct(F.when(hg <= ag, h).alias("src"), F.when(hg <= ag, a).alias("dst"),
                 F.when(hg == ag, 0.5).otherwise(1.0).alias("w")),
        F.struct(F.when(hg >= ag, a).alias("src"), F.when(hg >= ag, h).alias("dst"),
                 F.when(hg == ag, 0.5).otherwise(1.0).alias("w")),
    )
    weighted = (
        f.select("div", "season", F.inline(edges))
        .where(F.col("src").isNotNull())
        .groupBy("div", "season", "src", "dst")
        .agg(F.sum("w").alias("w"))
    )
    return weighted.groupBy("div", "season").applyInPandas(_pagerank_solve, PAGERANK_SCHEMA)


# Poisson strengths ---------------------------------------------------------

POISSON_SCHEMA = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("attack", T.DoubleType()),
        T.StructField("defence", T.DoubleType()),
        T.StructField("home_advantage", T.DoubleType()),
    ]
)
# The same with the club's number in its season.
NUMBERED_SCHEMA = T.StructType([T.StructField("team", T.IntegerType()) if f.name == "team" else f for f in POISSON_SCHEMA])

# Newton steps before a fit counts as failed.
POISSON_STEPS = 100


def _solved(times, target: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """``x`` with ``times(x) == target``, by conjugate gradients, for a positive definite matrix known by its products."""
    x, rest = np.zeros_like(target), target.copy()
    scaled = rest / diagonal
    way, size = scaled.copy(), rest @ scaled
    enough = 1e-24 * size
    for _ in range(20 * len(target)):
        if size <= enough:
            break
        product = times(way)
        length = size / (way @ product)
        x += length * way
        rest -= length * product
        scaled = rest / diagonal
        size, last = rest @ scaled, size
        way = scaled + (size / last) * way
    return x


def _poisson_fit(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    clubs, codes = np.unique(np.concatenate([pdf["home_team"], pdf["away_team"]]), return_inverse=True)
    c = len(clubs)
    hi, ai = codes[: len(pdf)], codes[len(pdf) :]
    n = pdf["n"].to_numpy(dtype=float)
    sh = pdf["hg"].to_numpy(dtype=float)
    sa = pdf["ag"].to_numpy(dtype=float)
    # Parameters: m, h, a[0..c), d[0..c).
    theta = np.zeros(2 + 2 * c)
    theta[0] = np.log(max((sh.sum() + sa.sum()) / (2 * n.sum()), 1e-9))
    pen = np.zeros(2 + 2 * c)
    pen[2:] = 2 * POISSON_RIDGE

    # Home goals use m + h + a_home - d_away, away goals m + a_away - d_home. The matrix of second
    # derivatives is only ever multiplied, pairing by pairing, so it is never laid out.
    def per_pairing(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, d = x[2 : 2 + c], x[2 + c :]
        return x[0] + x[1] + a[hi] - d[ai], x[0] + a[ai] - d[hi]

    def per_parameter(home: np.ndarray, away: np.ndarray, sign: int = -1) -> np.ndarray:
        a = np.bincount(hi, home, c) + np.bincount(ai, away, c)
        d = np.bincount(ai, home, c) + np.bincount(hi, away, c)
        return np.concatenate([[home.sum() + away.sum(), home.sum()], a, sign * d])

    for _ in range(POISSON_STEPS):
        home, away = (n * np.exp(logs) for logs in per_pairing(theta))

        def times(x: np.ndarray) -> np.ndarray:
            by_home, by_away = per_pairing(x)
            return per_parameter(home * by_home, away * by_away) + pen * x

        grad = per_parameter(sh - home, sa - away) - pen * theta
        step = _solved(times, grad, per_parameter(home, away, sign=1) + pen)
        theta = theta + step
        if np.max(np.abs(step)) < 1e-8:
            break
    else:
        raise RuntimeError(f"the goals model of season {key[0]} has not converged")
    return pd.DataFrame(
        {
            "season": key[0],
            "team": clubs,
            "attack": theta[2 : 2 + c],
            "defence": theta[2 + c :],
            "home_advantage": theta[1],
        }
    )


def poisson_strength_model(fixtures: DataFrame) -> DataFrame:
    """Attack, defence and home advantage per club and season from a ridge Poisson model.

    The log-likelihood depends on the fixtures only through, per pairing,
    the number of meetings and the goals each side scored, so Spark reduces
    fixtures to those sums and numbers the clubs; Newton's method then runs per season on
    them, in memory that grows with the season's pairings. A fit that does not
    converge is an error.
    """
    f = fixtures.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    pairs = materialize(
        f.groupBy("season", "home_team", "away_team").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("home_goals").cast("double").alias("hg"),
            F.sum("away_goals").cast("double").alias("ag"),
        ),
        "pairings",
    )
    sides = pairs.select("season", F.explode(F.array("home_team", "away_team")).alias("team")).distinct()
    clubs = materialize(
        sides.withColumn("club", F.row_number().over(Window.partitionBy("season").orderBy("team"))), "season-clubs"
    )
    numbered = pairs
    for side in ("home_team", "away_team"):
        numbers = clubs.select("season", F.col("team").alias(side), F.col("club").alias(f"{side}_number"))
        numbered = numbered.join(numbers, ["season", side]).drop(side).withColumnRenamed(f"{side}_number", side)
    fitted = numbered.groupBy("season").applyInPandas(_poisson_fit, NUMBERED_SCHEMA)
    return fitted.withColumnRenamed("team", "club").join(clubs, ["season", "club"]).select(POISSON_SCHEMA.names)

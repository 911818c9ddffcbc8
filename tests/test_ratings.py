"""Ratings and graph jobs against brute-force versions on fixtures built here."""

from __future__ import annotations

import datetime as dt
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from pitchlake.operators import ratings

SCHEMA = "div string, season int, match_date date, home_team string, away_team string, home_goals int, away_goals int"


def _fixtures(seed: int = 3, n: int = 120):
    rnd = random.Random(seed)
    clubs = [f"C{i}" for i in range(8)] + ["Z1", "Z2"]
    rows = []
    for k in range(n):
        h, a = rnd.sample(clubs[:8], 2)
        rows.append(("E0", 2001, dt.date(2001, 8, 1) + dt.timedelta(days=k), h, a, rnd.randint(0, 4), rnd.randint(0, 3)))
    rows.append(("E1", 2001, dt.date(2001, 9, 1), "Z1", "Z2", 1, 1))
    rows.append(("E1", 2001, dt.date(2001, 9, 8), "Z2", "Z1", 2, 0))
    return rows


def test_components_match_union_find(spark):
    out = {r.team: (r.component, r.size) for r in ratings.connected_team_components(
        spark.createDataFrame(_fixtures(), SCHEMA)).collect()}
    assert out["Z1"] == ("Z1", 2) and out["Z2"] == ("Z1", 2)
    assert all(out[f"C{i}"] == ("C0", 8) for i in range(8))


def test_a_long_chain_of_clubs_is_one_component(spark):
    chain = [("E0", 2001, dt.date(2001, 8, 1), f"C{k:03}", f"C{k + 1:03}", 1, 0) for k in range(60)]
    out = ratings.connected_team_components(spark.createDataFrame(chain, SCHEMA)).collect()
    assert {(r.component, r.size) for r in out} == {("C000", 61)} and len(out) == 61


def test_a_goals_model_that_has_not_converged_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(ratings, "POISSON_STEPS", 1)
    pairs = pd.DataFrame({"home_team": ["A", "B"], "away_team": ["B", "A"], "n": [1, 1], "hg": [5.0, 0.0], "ag": [0.0, 1.0]})
    with pytest.raises(RuntimeError, match="not converged"):
        ratings._poisson_fit((2001,), pairs)


def test_massey_is_the_minimum_norm_least_squares_solution(spark):
    data = [r for r in _fixtures() if r[0] == "E0"]
    out = ratings.massey_ratings(spark.createDataFrame(data, SCHEMA)).collect()
    clubs = sorted({r[3] for r in data} | {r[4] for r in data})
    idx = {c: i for i, c in enumerate(clubs)}
    x = np.zeros((len(data), len(clubs) + 1))
    y = np.zeros(len(data))
    for k, (_, _, _, h, a, hg, ag) in enumerate(data):
        x[k, idx[h]], x[k, idx[a]], x[k, -1], y[k] = 1, -1, 1, hg - ag
    sol = np.linalg.lstsq(x, y, rcond=None)[0]
    for r in out:
        assert abs(r.rating - sol[idx[r.team]]) < 1e-8
        assert abs(r.home_advantage - sol[-1]) < 1e-8


def test_pagerank_matches_power_iteration(spark):
    data = _fixtures()
    out = ratings.team_pagerank(spark.createDataFrame(data, SCHEMA)).collect()
    for div in ("E0", "E1"):
        assert abs(sum(r["rank"] for r in out if r.div == div) - 1) < 1e-9
    rows = [r for r in data if r[0] == "E0"]
    clubs = sorted({r[3] for r in rows} | {r[4] for r in rows})
    n = len(clubs)
    w = {c: {} for c in clubs}
    for *_, h, a, hg, ag in rows:
        for src, dst, x in ((a, h, 1.0 if hg > ag else 0.5 if hg == ag else 0), (h, a, 1.0 if ag > hg else 0.5 if hg == ag else 0)):
            if x:
                w[src][dst] = w[src].get(dst, 0) + x
    rank = {c: 1 / n for c in clubs}
    for _ in range(500):
        dangling = sum(rank[u] for u in clubs if not w[u])
        rank = {
            v: 0.15 / n + 0.85 * (sum(rank[u] * w[u].get(v, 0) / sum(w[u].values()) for u in clubs if w[u]) + dangling / n)
            for v in clubs
        }
    got = {r.team: r["rank"] for r in out if r.div == "E0"}
    assert all(abs(got[c] - rank[c]) < 1e-9 for c in clubs)


def test_poisson_fit_is_a_stationary_point(spark):
    data = _fixtures()
    out = ratings.poisson_strength_model(spark.createDataFrame(data, SCHEMA)).collect()
    a = {r.team: r.attack for r in out}
    d = {r.team: r.defence for r in out}
    h = out[0].home_advantage
    # The intercept is not returned; recover it from the goals total at the optimum.
    rates = [(np.exp(h + a[x] - d[y]), np.exp(a[y] - d[x])) for _, _, _, x, y, _, _ in data]
    goals = sum(hg + ag for *_, hg, ag in data)
    m = np.log(goals / sum(p + q for p, q in rates))
    grad_h = sum(hg - np.exp(m) * p for (p, _), (*_, hg, _) in zip(rates, data))
    assert abs(grad_h) < 1e-6
    for club in a:
        g = 0.0
        for (p, q), (_, _, _, x, y, hg, ag) in zip(rates, data):
            if x == club:
                g += hg - np.exp(m) * p
            if y == club:
                g += ag - np.exp(m) * q
        assert abs(g - 0.02 * a[club]) < 1e-6


def test_memory_of_the_goals_model_grows_with_pairings_not_with_clubs_squared():
    clubs = np.arange(2000)
    rng = np.random.default_rng(4)
    pairs = pd.DataFrame({"home_team": np.repeat(clubs, 5), "away_team": (np.repeat(clubs, 5) + np.tile(np.arange(1, 6), 2000)) % 2000})
    pairs = pairs.assign(n=1, hg=rng.poisson(1.5, 10_000).astype(float), ag=rng.poisson(1.1, 10_000).astype(float))
    tracemalloc.start()
    try:
        assert len(ratings._poisson_fit((2001,), pairs)) == 2000
        assert tracemalloc.get_traced_memory()[1] < 20e6
    finally:
        tracemalloc.stop()

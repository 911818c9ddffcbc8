"""Name variants against a plain Python computation over the small tables."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import regex
from pyspark.sql import functions as F

from pitchlake.operators.variants import fold_name
from pitchlake.plans import queries


def _fold(name: str) -> str:
    s = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c)).lower()
    return regex.sub(r"[^\p{L}\p{N}]+", " ", s).strip()


def test_fold_examples():
    # Decomposed accents, case, spacing and punctuation fold together; Utd and United do not.
    assert fold_name("Atlético  Kinranford") == fold_name("atlético kinranford") == "atletico kinranford"
    assert fold_name("St. Mirren-FC ") == "st mirren fc"
    assert fold_name("Utd") != fold_name("United")


def test_variants_match_brute_force(spark, small):
    m = spark.read.parquet(f"{small}/match_results.parquet")
    s = spark.read.parquet(f"{small}/league_standings.parquet")
    names = [r[0] for r in m.select("home_team").collect()] + [r[0] for r in m.select("away_team").collect()]
    names += [r[0] for r in s.select("team").collect()]
    occ = Counter(n for n in names if n is not None)
    groups = defaultdict(set)
    for n in occ:
        groups[_fold(n)].add(n)
    want = {(n, f, len(g), occ[n]) for f, g in groups.items() if len(g) >= 2 for n in g}
    got = {tuple(r) for r in queries.team_name_variants(spark, small).collect()}
    assert got == want and want
    assert all(isinstance(r.variants, int) for r in queries.team_name_variants(spark, small).where(F.col("variants") > 1).collect())

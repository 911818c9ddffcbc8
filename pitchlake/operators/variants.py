"""Club names that differ only in case, spacing, accents or punctuation.

Names are counted first (a map-side-combined aggregate), so the folding
function, which needs Unicode normalisation Spark does not offer, runs once
per distinct name on Arrow batches rather than once per feed line.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NOT_ALNUM = regex.compile(r"[^\p{L}\p{N}]+")


def fold_name(name: str) -> str:
    """NFKD, combining marks removed, lower case, non-alphanumeric runs -> one space, trimmed."""
    decomposed = unicodedata.normalize("NFKD", name)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _NOT_ALNUM.sub(" ", bare.lower()).strip()


@F.pandas_udf(T.StringType())
def folded(names: pd.Series) -> pd.Series:
    """Folded form of each name (NULL stays NULL)."""
    return names.map(lambda n: None if n is None else fold_name(n))


def team_name_variants(names: DataFrame) -> DataFrame:
    """Distinct names sharing their folded form with another distinct name.

    ``names`` has one column ``name``, one row per appearance. Output: name,
    folded, variants (distinct names with that folded form) and occurrences
    (appearances of the exact name).
    """
    counts = (
        names.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .withColumn("folded", folded(F.col("name")))
    )
    same = Window.partitionBy("folded")
    return (
        counts.withColumn("variants", F.count(F.lit(1)).over(same))
        .where(F.col("variants") >= 2)
        .select("name", "folded", F.col("variants").cast("bigint"), F.col("occurrences").cast("bigint"))
    )

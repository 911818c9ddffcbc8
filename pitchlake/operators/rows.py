"""User row functions: map, flat map, filter and chains of table steps.

User code receives Arrow batches as pandas DataFrames (``mapInPandas``,
``pandas_udf``), so Python is called once per batch of rows, never once per
row, and the rest of the plan stays in the JVM. Where a column expression can
say the same, prefer it: Catalyst can push it down and compile it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RowBatchFn = Callable[[pd.DataFrame], pd.DataFrame]


def map_rows(df: DataFrame, fn: RowBatchFn, schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to each batch of rows; it must return one output row per input row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if len(out) != len(batch):
                raise ValueError(f"map function returned {len(out)} rows for {len(batch)}")
            yield out

    return df.mapInPandas(run, schema)


def flat_map_rows(df: DataFrame, fn: RowBatchFn, schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to each batch of rows; it may return any number of rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def filter_rows(df: DataFrame, predicate: Callable[..., pd.Series], columns: Sequence[str]) -> DataFrame:
    """Keep the rows for which ``predicate(*column_series)`` is true (NULL drops the row)."""
    accept = F.pandas_udf(predicate, T.BooleanType())
    return df.where(F.coalesce(accept(*[F.col(f"`{c}`") for c in columns]), F.lit(False)))


def transform_chain(df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply table-to-table steps in order; the result is one lazy plan."""
    for step in steps:
        df = df.transform(step)
    return df


# Default user functions over match rows. They read goals with the same rule as
# the JVM-side ``lenient_int``: optional sign, digits, optional fraction.
_LENIENT = r"^([+-]?[0-9]+)(?:\.[0-9]*)?\Z"
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def lenient_int_series(s: pd.Series) -> pd.Series:
    """pandas counterpart of ``lenient_int``: nullable Int64, NULL when unreadable."""
    digits = s.astype("string").str.extract(_LENIENT, expand=False)
    num = pd.to_numeric(digits, errors="coerce")
    num = num.where((num >= _INT_MIN) & (num <= _INT_MAX))
    return num.astype("Int64")


def fixture_and_goal_difference(batch: pd.DataFrame) -> pd.DataFrame:
    """(home_team, away_team, fthg, ftag) -> (``"home v away"``, home minus away goals)."""
    fixture = batch["home_team"].astype("string") + " v " + batch["away_team"].astype("string")
    diff = lenient_int_series(batch["fthg"]) - lenient_int_series(batch["ftag"])
    return pd.DataFrame({"fixture": fixture, "goal_diff": diff.astype("Int32")})


FIXTURE_SCHEMA = "fixture string, goal_diff int"


def one_row_per_goal(batch: pd.DataFrame) -> pd.DataFrame:
    """One ``H`` row per home goal and one ``A`` row per away goal of each match."""
    home = lenient_int_series(batch["fthg"]).fillna(0).clip(lower=0).to_numpy(dtype=np.int64)
    away = lenient_int_series(batch["ftag"]).fillna(0).clip(lower=0).to_numpy(dtype=np.int64)
    keep = batch[["home_team", "away_team", "match_date"]].reset_index(drop=True)
    parts = []
    for side, counts in (("H", home), ("A", away)):
        idx = np.repeat(np.arange(len(keep)), counts)
        part = keep.iloc[idx].reset_index(drop=True)
        part["side"] = side
        parts.append(part)
    return pd.concat(parts, ignore_index=True)


GOAL_ROW_SCHEMA = "home_team string, away_team string, match_date string, side string"


def high_scoring(fthg: pd.Series, ftag: pd.Series) -> pd.Series:
    """Accepts matches whose two goal texts both read as ints summing to more than 2."""
    total = lenient_int_series(fthg) + lenient_int_series(ftag)
    return (total > 2).fillna(False).astype(bool)

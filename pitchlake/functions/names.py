"""Column-name operations: legal names for Avro, year prefixes, record binding.

All of these only rewrite the plan's projection: no row is touched, and
Catalyst collapses them into the neighbouring projections.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.functions.text import col

# Characters Avro rejects in names, and the words that replace them.
NAME_REPLACEMENTS = ((">", "GreaterThan"), ("<", "LessThan"), (".", "Point"))

# Years of the wide standings table.
STANDINGS_YEARS = tuple(range(2000, 2017))


def legal_name(name: str) -> str:
    """``BbMx>2.5`` -> ``BbMxGreaterThan2Point5``; other names are unchanged."""
    for char, word in NAME_REPLACEMENTS:
        name = name.replace(char, word)
    return name


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns whose names hold ``>``, ``<`` or ``.`` so Avro accepts them.

    Raises ``ValueError`` when two columns would end up with the same name.
    Values, types and column order are unchanged.
    """
    new = [legal_name(n) for n in df.columns]
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {old!r} both become {name!r}")
        seen[name] = old
    if new == df.columns:
        return df
    return df.toDF(*new)


def prefix_year_columns(
    df: DataFrame,
    keys: Sequence[str] = ("team",),
    years: Iterable[int] = STANDINGS_YEARS,
    source: str = "pos_{year}",
    target: str = "y{year}",
) -> DataFrame:
    """Keep ``keys`` and rename each year column to ``y<year>``; drop the rest.

    A missing year column is an error (Spark's analyzer raises on it).
    """
    cols = [col(k) for k in keys]
    cols += [col(source.format(year=y)).alias(target.format(year=y)) for y in years]
    return df.select(*cols)


def conform_schema(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Bind columns to a record type by name, ignoring case, and drop the rest.

    Unlike ``DataFrame.to``, a field with no matching column is an error rather
    than a NULL column, and two columns equal ignoring case are an error too.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    by_lower: dict[str, str] = {}
    for name in df.columns:
        key = name.lower()
        if key in by_lower:
            raise ValueError(f"columns {by_lower[key]!r} and {name!r} are equal ignoring case")
        by_lower[key] = name
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"no column for record fields {missing}")
    return df.select(
        *[col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def unpivot_years(
    df: DataFrame,
    ids: Sequence[str],
    years: Iterable[int] = STANDINGS_YEARS,
    source: str = "pos_{year}",
    year_col: str = "match_year_date",
    value_col: str = "epl_standing",
) -> DataFrame:
    """One row per input row and year: ``ids``, the year as int, the cell text.

    NULL cells are kept, so every input row gives exactly one row per year.
    """
    years = list(years)
    pairs = F.array(
        *[F.struct(F.lit(y).alias("y"), col(source.format(year=y)).alias("v")) for y in years]
    )
    return df.select(*[col(i) for i in ids], F.inline(pairs)).select(
        *[col(i) for i in ids],
        F.col("y").cast("int").alias(year_col),
        F.col("v").cast("string").alias(value_col),
    )

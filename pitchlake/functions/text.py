"""Column expressions that turn landed text into typed values.

Every value of the raw feeds arrives as text. These helpers convert it with
built-in Spark expressions only, so they run inside whole-stage code
generation, never raise on junk (the session may run with ANSI mode on) and
give NULL for anything they cannot read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z: a $ would also match before a final line break.
# Optional sign, digits, then optionally a point and more digits.
LENIENT_INT_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"
# Day/month/year with one- or two-digit day and month, two- or four-digit year.
DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})\z"
# Digits only: no sign, space or point.
DIGITS_PATTERN = r"^[0-9]+\z"
# A plain decimal price: digits, optionally a point and digits.
PLAIN_DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
# Two-digit years below this value belong to the 2000s, the rest to the 1900s.
TWO_DIGIT_YEAR_PIVOT = 50


def col(c: Column | str) -> Column:
    """A column from a name or a column; names are quoted so dots stay literal."""
    if isinstance(c, Column):
        return c
    return F.col(f"`{c}`")


def lenient_int(c: Column | str) -> Column:
    """Integer part of a decimal text, truncated toward zero.

    ``31`` -> 31, ``30.9`` -> 30, ``-2.7`` -> -2, ``3.`` -> 3. Spaces, exponents,
    other characters, empty text and values outside the 32-bit range give NULL.
    """
    return F.regexp_extract(col(c), LENIENT_INT_PATTERN, 1).try_cast("int")


def digits_int(c: Column | str) -> Column:
    """The value of a digits-only text as int; NULL for anything else or overflow."""
    c = col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("int"))


def plain_price(c: Column | str) -> Column:
    """A decimal price greater than 1 as double, else NULL."""
    c = col(c)
    value = F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast("double"))
    return F.when(value > 1.0, value)


def day_first_date(c: Column | str) -> Column:
    """Calendar day of a ``d/M/yy`` or ``d/M/yyyy`` text; NULL when invalid.

    Two-digit years 00-49 read as 2000-2049 and 50-99 as 1950-1999: a fixed
    window, so a result never depends on the day the job runs. One regular
    expression checks the shape; Spark's strict date parser then rejects
    impossible days such as 31/02. It reads ``yy`` as 2000-2099, so results
    from 2050 on move back a hundred years (no century year lies in that
    range, so a valid 29 February stays valid).
    """
    c = col(c)
    four_digits = F.length(F.substring_index(c, "/", -1)) == 4
    short = F.try_to_date(c, "d/M/yy")
    shifted = F.when(F.year(short) >= 2000 + TWO_DIGIT_YEAR_PIVOT, F.add_months(short, -1200)).otherwise(short)
    long = F.try_to_date(c, "d/M/yyyy")
    return F.when(
        c.rlike(DAY_FIRST_PATTERN),
        F.when(four_digits, F.when(F.year(long) >= 1, long)).otherwise(shifted),
    )


def year_from_date(c: Column | str) -> Column:
    """Calendar year of a day-first date text as int, NULL when invalid."""
    return F.year(day_first_date(c))


def season_of(day: Column) -> Column:
    """Season a match day belongs to: its year from July on, else the year before."""
    return F.when(F.month(day) >= 7, F.year(day)).otherwise(F.year(day) - 1)

"""Erasing a person's name from stored matches on request."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchlake.functions.text import col
from pitchlake.operators.league import referee_name
from pitchlake.plans.versioned import VersionedTable


def erase_referee(table: VersionedTable, name: str) -> list[str]:
    """Take the referee ``name`` out of every line of ``table`` and out of its history.

    Names are compared trimmed and in lower case, and must then be equal. A
    blank name is refused. Returns the folders of the table that earlier runs
    left, which may still hold the name until the storage owner removes them.
    """
    if not name.strip(" "):
        raise ValueError("name a referee")
    return table.erase("referee", referee_name(col("referee")) == referee_name(F.lit(name)))

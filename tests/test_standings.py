"""Correction history per standings cell, checked against a plain Python fold."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pitchlake.functions.names import STANDINGS_YEARS
from pitchlake.operators import standings as st

STANDINGS_SCHEMA = "team string, " + ", ".join(f"pos_{y} string" for y in STANDINGS_YEARS) + ", div string"
CORRECTIONS_SCHEMA = (
    "correction_id bigint, team string, year int, new_position string, issued_at timestamp, reason string"
)


def standings_row(team, div="E0", **cells):
    return (team, *[cells.get(f"pos_{y}") for y in STANDINGS_YEARS], div)


def build(spark):
    # Made-up clubs: one busy cell, one cell whose two rows disagree, one quiet club.
    standings = [
        standings_row("Hot FC", pos_2005="4"),
        standings_row("Split FC", pos_2003="2"),
        standings_row("Split FC", pos_2003="3"),
        standings_row("Quiet FC", pos_2001="5"),
        standings_row("Quiet FC", pos_2001="5"),
    ]
    rng = random.Random(7)
    base = dt.datetime(2020, 1, 1)
    rows = []
    ids = list(range(1, 201))
    rng.shuffle(ids)
    for i, cid in enumerate(ids):
        # Several corrections share an issue time; some clear the cell.
        issued = base + dt.timedelta(seconds=i // 3)
        pos = None if cid % 17 == 0 else str(1 + cid % 20)
        rows.append((cid, "Hot FC", 2005, pos, issued, "busy"))
    rows += [
        (301, "Split FC", 2003, "9", base, "first"),
        (302, "Split FC", 2003, "9", base + dt.timedelta(days=1), "same again"),
        (303, "Quiet FC", 2001, "5", base, "no change"),
        (304, "Nobody FC", 2001, "1", base, "unknown club"),
        (305, "Quiet FC", 2001, "21", base, "bad position"),
    ]
    rows.append(rows[0])  # an exact repeat
    return (
        spark.createDataFrame(standings, STANDINGS_SCHEMA),
        spark.createDataFrame(rows, CORRECTIONS_SCHEMA),
        standings,
        rows,
    )


def fold(standings, rows):
    cells = {}
    for r in standings:
        for y, v in zip(STANDINGS_YEARS, r[1:-1]):
            cells.setdefault((r[0], y), set()).add(v)
    known = {r[0] for r in standings}
    valid = {}
    for cid, team, year, pos, issued, _ in rows:
        if team in known and 2000 <= year <= 2016 and (pos is None or (pos.isdigit() and 1 <= int(pos) <= 20 and pos[0] != "0")):
            valid[cid] = (team, year, pos, issued)
    out = set()
    by_cell = {}
    for cid, (team, year, pos, issued) in valid.items():
        by_cell.setdefault((team, year), []).append((issued, cid, pos))
    for (team, year), items in by_cell.items():
        agreed = cells.get((team, year), set())
        old = next(iter(agreed)) if len(agreed) == 1 and None not in agreed else None
        for issued, cid, pos in sorted(items):
            out.add((team, year, cid, issued, old, pos, pos != old))
            old = pos
    return out


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_cell_history_matches_fold_across_ranges(spark, partitions):
    standings, corrections, s_rows, c_rows = build(spark)
    got = st.standings_cell_history(standings, corrections, partitions=partitions)
    assert got.columns == ["team", "year", "correction_id", "issued_at", "old_position", "new_position", "applied"]
    rows = {tuple(r) for r in got.collect()}
    assert len(rows) == got.count() == 203
    assert rows == fold(s_rows, c_rows)

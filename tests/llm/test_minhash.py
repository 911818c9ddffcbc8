"""Near-duplicates by similar sets against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from pitchlake.llm import minhash
from pitchlake.llm.minhash import similar_set_groups


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()


def plain_groups(rows, percent=85):
    """Smallest reachable id of every (id, text), comparing each pair of sets."""
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return sets, group


def edited_copies(seed, copies, size=60):
    """Texts in families whose members differ in a few words."""
    draw = np.random.default_rng(seed)
    rows = []
    for family in range(6):
        base = [f"w{draw.integers(0, 400)}" for _ in range(size)]
        for _ in range(copies):
            words = list(base)
            for _ in range(draw.integers(0, 6)):
                words[draw.integers(0, len(words))] = f"x{draw.integers(0, 400)}"
            rows.append(" ".join(words[: len(words) - int(draw.integers(0, 4))]))
    order = draw.permutation(len(rows))
    return [(int(i) + 1, rows[k]) for i, k in enumerate(order)]


@pytest.mark.parametrize("group_rows", [2_000, 7])
def test_equal_to_comparing_all_pairs(table, monkeypatch, group_rows):
    monkeypatch.setattr(minhash, "GROUP_ROWS", group_rows)
    rows = edited_copies(3, 25) + [(900, "one"), (901, "ONE"), (902, "one two"), (903, "one\ttwo"), (904, None), (905, " ")]
    sets, want = plain_groups(rows)
    got = {r.doc_id: r for r in similar_set_groups(table(rows)).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == want[i]) for i, r in got.items())
    assert 6 < len(set(want.values())) < 120


def test_odd_rows(table):
    text = "a b c d e f g"
    rows = [(None, text), (3, text), (3, text), (2, text + " "), (5, "other words in here"), (5, text), (6, "")]
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in similar_set_groups(table(rows)).collect())
    assert got == [
        (0, 5, None, False),
        (2, 5, 2, True),
        (3, 5, 2, False),
        (3, 5, 2, False),
        (5, 2, 5, True),
        (5, 5, 2, False),
        (6, 0, 6, True),
    ]
    assert similar_set_groups(table(rows).limit(0)).count() == 0
    with pytest.raises(ValueError):
        similar_set_groups(table(rows), percent=70)

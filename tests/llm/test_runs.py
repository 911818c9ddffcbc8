"""Repeated words against a plain search for runs."""

from __future__ import annotations

import random

import numpy as np

from pitchlake.llm.runs import MIN_PERIODS, MIN_WORDS, collapse_runs, find_runs


def plain_runs(words):
    """Every run of ``words``, found by comparing them with themselves a period later."""
    found = []
    for period in range(1, len(words) // MIN_PERIODS + 1):
        at = period
        while at < len(words):
            stop = at
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            start = at - period
            if stop - start >= max(MIN_WORDS, MIN_PERIODS * period) and not any(
                all(words[k] == words[k - less] for k in range(start + less, stop)) for less in range(1, period)
            ):
                found.append((start, stop - start, period))
            at = max(stop, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_words(draw):
    words, size = [], draw.choice([0, 3, 8, 30, 90])
    while len(words) < size:
        if words and draw.random() < 0.5:
            period = draw.randint(1, min(len(words), 12))
            words += (words[-period:] * 7)[: draw.randint(1, 7 * period)]
        else:
            words.append(draw.randrange(4))
    return words


def test_runs_equal_a_plain_search():
    draw = random.Random(5)
    some = 0
    for _ in range(1500):
        words = repetitive_words(draw)
        want = plain_runs(words)
        assert find_runs(np.array(words, dtype=np.int64)) == want
        some += len(want)
    assert some > 500


def test_a_long_text_of_one_word_takes_little_time():
    assert find_runs(np.zeros(100_000, dtype=np.int64)) == [(0, 100_000, 1)]


def test_texts_and_odd_rows(table):
    rows = [
        (1, "so a b  a b\ta b a\nb a end"),
        (2, "one two three"),
        (3, None),
        (4, ""),
        (5, "x " * 5),
        (6, "x " * 6 + "é É " * 4),
        (6, "x " * 6 + "é É " * 4),
        (None, "y y y y y y"),
    ]
    got = {r.doc_id: r for r in collapse_runs(table(rows)).collect()}
    assert tuple(got[1])[1:] == (1, 1, 9, 2, 4500, "1,9,2\n", "so a b end")
    assert tuple(got[2])[1:] == (0, None, None, None, None, "", "one two three")
    assert tuple(got[3])[1:] == tuple(got[4])[1:] == (0, None, None, None, None, "", "")
    assert got[5].n_runs == 0
    assert tuple(got[6])[1:] == (2, 6, 8, 2, 4000, "0,6,1\n6,8,2\n", "x é É")
    assert got[None].collapsed == "y"
    assert collapse_runs(table(rows)).filter("doc_id = 6").count() == 2
    assert collapse_runs(table(rows).limit(0)).count() == 0

"""Runs of repeated words: stretches of a text that repeat one sequence of words over and over."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# A run holds its period at least this many times, and has at least this many words.
MIN_PERIODS = 4
MIN_WORDS = 6
RUN_COLUMNS = "n_runs long, start long, length long, period long, exponent_milli long, runs string, collapsed string"


def repetitive_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of positions in ``words`` (numbers of words) that between them hold every run whole.

    In a run of period q, every three words from the second period on have last
    been seen at most q words before. A stretch of such places, m in a row, can't
    have runs with periods over (m + 2) / 3, so places with a larger distance part
    it. Most texts have no stretch left after a few rounds.
    """
    n = len(words)
    if n < MIN_WORDS:
        return []
    wide = words.astype(np.uint64)
    triple = (wide[:-2] * np.uint64(0x9E3779B97F4A7C15) + wide[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + wide[2:]
    order = np.argsort(triple, kind="stable")
    again = triple[order[1:]] == triple[order[:-1]]
    distance = np.full(n - 2, n, dtype=np.int64)
    distance[order[1:][again]] = (order[1:] - order[:-1])[again]
    places = np.flatnonzero(distance < n)
    while len(places):
        heads = np.flatnonzero(np.r_[True, np.diff(places) > 1])
        sizes = np.diff(np.r_[heads, len(places)])
        fits = distance[places] <= np.repeat((sizes + 2) // 3, sizes)
        if fits.all():
            firsts = places[heads]
            # A run starts up to a period and two words before its first such place, which is where three words start.
            return [(max(0, int(a - (m + 2) // 3)), int(a + m + 2)) for a, m in zip(firsts, sizes)]
        places = places[fits]
    return []


def _suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``words``: length and link of each state, and the state of each prefix."""
    following: list[dict[int, int]] = [{}]
    length, link, prefixes, last = [0], [-1], [], 0
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        following.append({})
        at = last
        while at >= 0 and word not in following[at]:
            following[at][word] = new
            at = link[at]
        if at >= 0:
            old = following[at][word]
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                copy = len(length)
                length.append(length[at] + 1)
                link.append(link[old])
                following.append(following[old].copy())
                while at >= 0 and following[at].get(word) == old:
                    following[at][word] = copy
                    at = link[at]
                link[old] = link[new] = copy
        prefixes.append(new)
        last = new
    return length, link, prefixes


class LastOccurrences:
    """For every suffix of a growing text, where it last ended: a link-cut tree over suffix links.

    The path from a prefix to the root holds its suffixes. It falls into segments
    that last ended at the same place, each kept as a splay tree by depth. Its
    root carries that place.
    """

    def __init__(self, length: list[int], link: list[int]):
        n = len(length)
        self.length = length
        self.up = link[:]  # parent in the splay tree, or of the segment
        self.shallower = [-1] * n
        self.deeper = [-1] * n
        self.ended = [-1] * n

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.shallower, self.deeper
        y = up[x]
        z = up[y]
        if z >= 0:
            if left[z] == y:
                left[z] = x
            elif right[z] == y:
                right[z] = x
        up[x] = z
        if left[y] == x:
            inner = left[y] = right[x]
            right[x] = y
        else:
            inner = right[y] = left[x]
            left[x] = y
        if inner >= 0:
            up[inner] = y
        up[y] = x

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its segment's tree."""
        up, left, right = self.up, self.shallower, self.deeper
        top = -1
        while True:
            y = up[x]
            if y < 0 or (left[y] != x and right[y] != x):
                break
            z, top = up[y], y
            if z >= 0 and (left[z] == y or right[z] == y):
                top = z
                self._rotate(y if (left[y] == x) == (left[z] == y) else x)
            self._rotate(x)
        if top >= 0:
            self.ended[x] = self.ended[top]

    def append(self, state: int, end: int) -> list[tuple[int, int]]:
        """Recolour the path of the prefix that ends at ``end``.

        Returns, for each segment met, where it last ended and the length of its longest suffix.
        """
        up, right, ended = self.up, self.deeper, self.ended
        met, below, at = [], -1, state
        while at >= 0:
            self._splay(at)
            before = ended[at]
            if before >= 0:
                met.append((before, self.length[at]))
            cut = right[at]
            if cut >= 0:
                ended[cut] = before  # the deeper rest stays a segment of its own
            right[at] = below
            below, at = at, up[at]
        ended[below] = end
        return met


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of ``words`` (numbers of words) as start, length and period, in order.

    A run is a longest stretch whose words equal those a period before, for its
    smallest period, with at least four periods and six words.

    Words are appended one by one. If the longest suffix that last ended d words
    ago has d words or more, it makes a square of period d: the text repeats its
    last d words. Such a square has the smallest period. Its length gives the
    start of the run, which is then followed to its end.
    """
    found: set[tuple[int, int, int]] = set()
    for begin, stop in repetitive_stretches(words):
        part = words[begin:stop].tolist()
        length, link, prefixes = _suffix_links(part)
        tree = LastOccurrences(length, link)
        followed: dict[int, int] = {}  # end of the last run of each period
        for end, state in enumerate(prefixes):
            for before, common in tree.append(state, end):
                period = end - before
                size = common + period
                if size < MIN_PERIODS * period or size < MIN_WORDS or followed.get(period, -1) >= end:
                    continue
                after = end + 1
                while after < len(part) and part[after] == part[after - period]:
                    after += 1
                followed[period] = after - 1
                start, after = begin + end + 1 - size, begin + after
                # What this stretch has of a run that goes on outside is found whole in another.
                cut_left = start == begin > 0 and words[start - 1] == words[start - 1 + period]
                cut_right = after == stop < len(words) and words[after] == words[after - period]
                if not (cut_left or cut_right):
                    found.add((start, after - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _described(text: str | None) -> tuple:
    """The values of ``RUN_COLUMNS`` for one text."""
    words = text.encode().split() if text else []
    numbers: dict[bytes, int] = {}
    new = count()
    coded = np.fromiter((numbers[w] if w in numbers else numbers.setdefault(w, next(new)) for w in words), np.int64, len(words))
    runs = find_runs(coded)
    if not runs:
        return 0, None, None, None, None, "", b" ".join(words).decode()
    dropped = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    kept = np.flatnonzero(dropped.cumsum()[:-1] == 0).tolist()
    start, length, period = min(runs, key=lambda run: (-run[1], run[0], run[2]))
    listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
    collapsed = b" ".join([words[i] for i in kept]).decode()
    return len(runs), start, length, period, 1000 * length // period, listed, collapsed


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find runs of repeated words in every text, and the text with each run cut to one period.

    Returns ``doc_id``; ``n_runs``; ``start``, ``length``, ``period`` and
    ``exponent_milli`` (periods in thousandths) of the longest run, null without
    one; ``runs``, a line ``start,length,period`` for each; and ``collapsed``,
    the words left, joined by spaces. Runs may overlap, and a word goes if any run
    has it after its first period.

    Words are parted by ASCII white space and compared exactly. Each text is
    read on its own, so memory depends on the longest text only. A null text
    counts as empty and has no runs. Rows that repeat an id stay. An empty table
    gives no rows. Other columns are not read.
    """
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    names = [c.split()[0] for c in RUN_COLUMNS.split(", ")]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([_described(text) for text in batch["text"]], columns=names, dtype=object)
            for name in names[:5]:
                out[name] = out[name].astype("Int64")
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out

    return rows.mapInPandas(scan, "doc_id long, " + RUN_COLUMNS)

"""Suffix arrays by induced sorting, with whole buckets moved at a time."""

from __future__ import annotations

import numpy as np

# Symbols up to which whole buckets are moved at a time. With more, most buckets hold a few suffixes.
FEW_SYMBOLS = 1_000


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it; equal symbols follow the next other one."""
    change = np.flatnonzero(text[:-1] != text[1:])
    rises = np.concatenate([text[change] < text[change + 1], [True]])  # the last suffix counts as smaller
    return rises[np.searchsorted(change, np.arange(len(text)))]


def _deal(rows: np.ndarray, symbols: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append rows to the buckets of their symbols, in order."""
    if not len(rows):
        return
    order = np.argsort(symbols, kind="stable")
    rows, symbols = rows[order], symbols[order]
    heads = np.flatnonzero(np.diff(symbols, prepend=-1)).tolist()
    for begin, end in zip(heads, [*heads[1:], len(rows)]):
        buckets[symbols[begin]].append(rows[begin:end])


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost-smaller ones in order.

    The larger suffixes are induced from the smallest bucket upwards, then the
    smaller ones from the largest bucket downwards. Suffixes that lead into their
    own bucket are moved in waves, as many as the longest run of one symbol.
    """
    n_symbols = int(text.max()) + 1
    symbols = text.astype(np.int32)
    seeded: list[list[np.ndarray]] = [[] for _ in range(n_symbols)]
    _deal(seeds, symbols[seeds], seeded)
    none = np.empty(0, dtype=seeds.dtype)

    def lead(rows: np.ndarray, kind: bool, buckets: list[list[np.ndarray]]) -> None:
        before = rows[rows > 0] - 1
        before = before[smaller[before] == kind]
        _deal(before, symbols[before], buckets)

    larger: list[list[np.ndarray]] = [[] for _ in range(n_symbols)]
    upper: list[np.ndarray] = []
    for symbol in range(n_symbols):
        waves = []
        while larger[symbol]:
            wave = np.concatenate(larger[symbol])
            larger[symbol] = []
            waves.append(wave)
            lead(wave, False, larger)
        upper.append(np.concatenate(waves) if waves else none)
        for rows in seeded[symbol]:
            lead(rows, False, larger)
    lower: list[list[np.ndarray]] = [[] for _ in range(n_symbols)]
    out: list[np.ndarray] = []
    for symbol in reversed(range(n_symbols)):
        waves = []
        while lower[symbol]:
            wave = np.concatenate(lower[symbol])
            lower[symbol] = []
            waves.append(wave)
            lead(wave, True, lower)
        if waves:
            out.append(np.concatenate(waves)[::-1])
        if len(upper[symbol]):
            out.append(upper[symbol])
            lead(upper[symbol][::-1], True, lower)
    out.append(np.array([len(text) - 1], dtype=seeds.dtype))  # the closing symbol, which nothing leads to
    return np.concatenate(out[::-1])


def _induce_singly(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """What ``_induce`` returns, with one suffix moved at a time: for texts of many symbols."""
    counts = np.bincount(text)
    begins, ends = (counts.cumsum() - counts).tolist(), counts.cumsum().tolist()
    free = ends.copy()
    symbols, kinds = text.tolist(), smaller.tolist()
    order = [0] * len(symbols)  # the first suffix leads to no other, so a 0 also stands for a free place
    for row in reversed(seeds.tolist()):
        free[symbols[row]] -= 1
        order[free[symbols[row]]] = row
    for row in order:  # larger suffixes are put ahead of where the loop is
        if row and not kinds[row - 1]:
            symbol = symbols[row - 1]
            order[begins[symbol]] = row - 1
            begins[symbol] += 1
    for place in range(len(order) - 1, -1, -1):
        row = order[place]
        if row and kinds[row - 1]:
            symbol = symbols[row - 1]
            ends[symbol] -= 1
            order[ends[symbol]] = row - 1
    return np.array(order, dtype=seeds.dtype)


def _names(text: np.ndarray, ordered: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers for leftmost-smaller substrings in order; equal ones share a number."""
    a, b = ordered[:-1], ordered[1:]
    differs = np.ones(len(a), dtype=bool)
    live = np.flatnonzero(ends[a] - a == ends[b] - b)
    step = 0
    while len(live):
        live = live[text[a[live] + step] == text[b[live] + step]]
        over = a[live] + step >= ends[a[live]]
        differs[live[over]] = False
        live = live[~over]
        step += 1
    return np.concatenate([[0], differs.cumsum()])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Begins of all suffixes in order.

    ``text`` holds numbers from 0 up and must end in a 0 that is found nowhere else.
    Leftmost-smaller substrings are named in order. Where some are equal, the
    suffix array of the string of names tells the order of the suffixes they begin.
    """
    induce = _induce if text.max() < FEW_SYMBOLS else _induce_singly
    smaller = _smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + np.int32(1)
    if not len(leftmost):
        return induce(text, smaller, np.array([len(text) - 1]))
    rough = induce(text, smaller, leftmost)
    mark = np.zeros(len(text), dtype=bool)
    mark[leftmost] = True
    ordered = rough[mark[rough]]
    ends = np.zeros(len(text), dtype=np.int32)
    ends[leftmost] = np.concatenate([leftmost[1:], [len(text) - 1]])
    names = _names(text, ordered, ends)
    if names[-1] + 1 == len(names):
        return induce(text, smaller, ordered)
    in_place = np.zeros(len(text), dtype=np.int64)
    in_place[ordered] = names
    return induce(text, smaller, leftmost[suffix_array(in_place[leftmost])])


def permuted_common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each begin in ``data``: the bytes that its suffix shares with the one before it in ``order``.

    At most ``limit`` bytes are counted. Prefixes are taken in the order of the
    text, so that one side is read in sequence. Begins outside ``order`` and its first have 0.
    """
    padded = np.concatenate([data, np.zeros(8 + limit, dtype=np.uint8)])
    words = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    previous = np.full(len(data), -1, dtype=np.int64)
    previous[order[1:]] = order[:-1]
    live = np.flatnonzero(previous >= 0)
    shared = np.zeros(len(data), dtype=np.int64)
    for step in range(0, limit, 8):
        change = words[live + step] ^ words[previous[live] + step]
        differs = change != 0
        lowest = change[differs]
        equal_bytes = np.bitwise_count((lowest & -lowest) - np.uint64(1)) // 8
        shared[live[differs]] = np.minimum(equal_bytes.astype(np.int64) + step, limit)
        live = live[~differs]
    shared[live] = limit
    return shared

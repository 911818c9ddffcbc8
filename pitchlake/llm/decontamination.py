"""Search for benchmark items in texts, also with some words changed."""

from __future__ import annotations

import re
import string
import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.tables import sent_if_small, stored
from pitchlake.llm.tokens import in_portions

MIN_WORDS = 8
# Shorter items count where they fill whole lines or sentences, and those under so many words where they fill a line.
MIN_SENTENCE_WORDS = 3
# Changed, added or missing words that an item may have, as a share of its words.
MAX_EDITS = 0.1
# Chance that a window within the bound is found by one of the repeats. Items that need
# more repeats than this are found by parts that have no edit.
RECALL = 0.98
MAX_REPEATS = 64
# Words of an embedding that make a key.
SAMPLED = 4
# Items of one class differ in length by less than this factor.
CLASS_WIDTH = 1.06
# Benchmark text that tasks hold at once; a larger benchmark takes more passes.
PASS_BYTES = 16_000_000
# Neighbouring words by which windows are chosen, and bits of their hash.
GRAM, GRAM_BITS = 4, 22

_FOLD = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)

# Ends of lines and sentences.
_BREAK = re.compile(r"\n|(?<=[.!?:;])[\"')\]]*\s+")
_LINE_END = re.compile(r"\n")
# The index that this worker used last, by the search that made it.
_LAST_INDEX: dict[str, "Index"] = {}


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case, with ASCII punctuation read as spaces."""
    return text.encode().translate(_FOLD).split() if text else []


def embed(windows: np.ndarray, sizes: np.ndarray, repeat_seed: int, steps: int) -> np.ndarray:
    """Random walks over word sequences: a row of ``steps`` words for each window.

    Every step writes the current word; whether the walk then moves on is a random
    bit that depends on the step and the word alone. Walks over similar sequences
    soon fall into step again, so few edits leave few different places. A walk
    that has passed its window's ``size`` writes zeros.
    """
    n = len(windows)
    padded = np.concatenate([windows, np.zeros((n, 1), dtype=windows.dtype)], axis=1).astype(np.uint64)
    width, words = padded.shape[1], padded.ravel()
    at = np.arange(n) * width
    ends = at + sizes
    out = np.zeros((steps, n), dtype=np.uint64)
    for step in range(steps):
        word = words[np.minimum(at, ends, out=at)]
        out[step] = word
        word = (word + np.uint64(step * 2654435761 + repeat_seed * 40503 + 1)) * np.uint64(0x9E3779B97F4A7C15)
        word ^= word >> np.uint64(29)
        word *= np.uint64(0xBF58476D1CE4E5B9)
        at += (word >> np.uint64(63)).view(np.int64)
    return out


def keys_of(windows: np.ndarray, sizes: np.ndarray, repeat_seed: int) -> np.ndarray:
    """A hash of some places of each window's embedding, drawn anew for each repeat.

    Words after a window's ``size`` must be zeros.
    """
    # A walk needs two steps a word on average; later places seldom hold words.
    shares = np.random.default_rng(repeat_seed).random(SAMPLED)
    walk = embed(windows, sizes, repeat_seed, 2 * windows.shape[1])
    key, rows = sizes.astype(np.uint64), np.arange(len(windows))
    for share in shares:
        key = (key ^ walk[(share * 2 * sizes).astype(np.int64), rows]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(31)
    return key


def edit_distance(item: list[int], text: list[int], limit: int) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into a start of ``text``, and that start's length.

    A distance over ``limit`` is given as ``limit + 1``.
    """
    far = limit + 1
    before = {j: j for j in range(min(limit, len(text)) + 1)}
    for i, word in enumerate(item, 1):
        row = {}
        for j in range(max(0, i - limit), min(len(text), i + limit) + 1):
            best = min(before.get(j, far), row.get(j - 1, far)) + 1
            if j:
                best = min(best, before.get(j - 1, far) + (word != text[j - 1]))
            row[j] = min(best, far)
        before = row
        if min(row.values(), default=far) >= far:
            return far, 0
    length = min(before, key=lambda j: (before[j], abs(j - len(item)), j), default=0)
    return before.get(length, far), length


class Index:
    """Benchmark items by class of length, with the keys of their windows."""

    def __init__(self, items: list[tuple], max_edits: float, min_words: int):
        self.number: dict[bytes, int] = {}
        self.items: list[tuple] = []
        # Items under ``min_words``, by their words.
        self.short: dict[tuple, list[int]] = defaultdict(list)
        classes = defaultdict(list)
        for name, text in items:
            ids = [self.number.setdefault(word, len(self.number) + 1) for word in words_of(text)]
            if len(ids) >= min_words:
                classes[int(np.log(len(ids)) / np.log(CLASS_WIDTH))].append(len(self.items))
                self.items.append((name, ids, int(max_edits * len(ids))))
            elif ids:
                self.short[tuple(words_of(text))].append(len(self.items))
                self.items.append((name, ids, 0))
        self.grams = np.zeros(1 << GRAM_BITS, dtype=bool)
        for _, ids, _ in self.items:
            if len(ids) < GRAM:
                continue
            self.grams[self.gram(np.array(ids, dtype=np.int64))] = True
        # For each class: window size and edits allowed, by number of repeats that the recall needs.
        self.classes: list[tuple[int, int, int]] = []
        self.by_key: list[dict[int, list[int]]] = []
        # For each number of words: the parts that long items have, with the item and the part's place in it.
        self.parts: dict[int, dict[tuple, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for _, members in sorted(classes.items()):
            self._add_class(members)

    @staticmethod
    def gram(ids: np.ndarray) -> np.ndarray:
        """A small number for every ``GRAM`` neighbouring words."""
        ids = ids.astype(np.uint64)
        mixed = ids[: len(ids) - GRAM + 1]
        for k in range(1, GRAM):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + ids[k : len(ids) - GRAM + 1 + k]
            mixed ^= mixed >> np.uint64(32)
        return (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - GRAM_BITS)).view(np.int64)

    def _add_class(self, members: list[int]) -> None:
        """Key the items' windows, in as many repeats as the recall needs."""
        width = min(len(self.items[m][1]) for m in members)
        edits = max(self.items[m][2] for m in members)
        windows = np.array([self.items[m][1][:width] for m in members], dtype=np.int64)
        sizes = np.full(len(members), width)
        changed, changed_sizes = self._changed(windows, edits)
        found, tables = np.zeros(len(changed), dtype=bool), []
        while not tables or found.mean() < RECALL:
            if len(tables) == MAX_REPEATS:
                self._add_parts(members)
                return
            keys = keys_of(windows, sizes, len(tables))
            found |= np.resize(keys, len(changed)) == keys_of(changed, changed_sizes, len(tables))
            tables.append(keys.tolist())
        for k, keys in enumerate(tables):
            if k == len(self.by_key):
                self.by_key.append({})
            for key, m in zip(keys, members):
                self.by_key[k].setdefault(key, []).append(m)
        self.classes.append((width, edits, len(tables)))

    def _add_parts(self, members: list[int]) -> None:
        """Cut items into one part more than they may have edits, so that an edited copy has one part unedited."""
        for m in members:
            _, ids, limit = self.items[m]
            size = len(ids) // (limit + 1)
            for at in range(0, size * (limit + 1), size):
                self.parts[size][tuple(ids[at : at + size])].append((m, at))

    def _changed(self, windows: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows with as many random edits as are allowed, to measure the recall."""
        draw, width = np.random.default_rng(len(windows)), windows.shape[1]
        rows = np.zeros((max(256, len(windows)), width), dtype=np.int64)
        for k, row in enumerate(rows):
            words = windows[k % len(windows)].tolist()
            for _ in range(edits):
                at, kind = int(draw.integers(0, len(words))), draw.integers(0, 3)
                words[at : at + int(kind != 0)] = [0] * int(kind != 1)  # add, drop or change
            row[: len(words[:width])] = words[:width]
        return rows, np.full(len(rows), width)

    def search(self, texts: list[str | None]) -> list[tuple]:
        """(text's place, item, first word, words, edits) for each item that a text holds."""
        split = [words_of(text) for text in texts]
        ends = np.fromiter(map(len, split), dtype=np.int64, count=len(split)).cumsum()
        ids = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.int64)
        done = 0
        for words in split:
            ids[done : done + len(words)] = list(map(self.number.get, words, repeat(0)))
            done += len(words)
        known = np.zeros(0, dtype=bool)
        if len(ids) >= GRAM:
            known = self.grams[self.gram(ids)] & (ids[: len(ids) - GRAM + 1] > 0)
        widest = max((width for width, _, _ in self.classes), default=0)
        total = np.concatenate([[0], known.cumsum(dtype=np.int32)])
        total = np.pad(total, (0, widest + GRAM), mode="edge")
        starts, widths, repeats = [], [], []
        for width, edits, n_repeats in self.classes:
            # An edit touches so many grams at most; other windows can't be near an item.
            grams = width - GRAM + 1
            near = np.flatnonzero(total[grams : grams + len(ids)] - total[: len(ids)] >= grams - GRAM * edits)
            starts.append(near)
            widths.append(np.full(len(near), width))
            repeats.append(np.full(len(near), n_repeats))
        best: dict[tuple[int, int], tuple] = {}
        if starts:
            rows = [np.concatenate(x) for x in (starts, widths, repeats)]
            for begin in range(0, len(rows[0]), 20_000):
                self._verify(ids, ends, *[x[begin : begin + 20_000] for x in rows], best)
        for size, parts in self.parts.items():
            self._search_parts(ids, ends, known, size, parts, best)
        if self.short:
            self._search_short(texts, split, best)
        return [(text, self.items[m][0], *found) for (text, m), found in best.items()]

    def _search_short(self, texts, split, best) -> None:
        """Look for short items that begin and end with a line or sentence; ``best`` takes the first place of each."""
        sizes = sorted(set(map(len, self.short)))
        tiny = [size for size in sizes if size < MIN_SENTENCE_WORDS]
        for number, (text, words) in enumerate(zip(texts, split)):
            for pattern, looked_for in ((_BREAK, sizes[len(tiny) :]), (_LINE_END, tiny)):
                if not looked_for:
                    continue
                breaks = [0, *accumulate(len(words_of(piece)) for piece in pattern.split(text or ""))]
                stops = set(breaks)
                for begin in breaks:
                    for size in looked_for:
                        if begin + size in stops:
                            for m in self.short.get(tuple(words[begin : begin + size]), ()):
                                best.setdefault((number, m), (begin, size, 0))

    def _search_parts(self, ids, ends, known, size, parts, best) -> None:
        """Extend the places of unedited parts to both sides; ``best`` takes the closest place of each item."""
        grams = max(0, size - GRAM + 1)
        total = np.concatenate([[0], known.cumsum()])
        last = np.arange(max(0, len(ids) - size + 1))
        if grams:
            last = last[total[last + grams] - total[last] == grams]
        for at in last.tolist():
            for m, place in parts.get(tuple(ids[at : at + size].tolist()), ()):
                text = int(np.searchsorted(ends, at, side="right"))
                start, stop = int(ends[text - 1]) if text else 0, int(ends[text])
                _, item, limit = self.items[m]
                allowed = min(limit, best[text, m][2] - 1) if (text, m) in best else limit
                if allowed < 0 or at + size > stop:
                    continue
                after = ids[at : min(stop, at + len(item) - place + allowed)].tolist()
                edits, length = edit_distance(item[place:], after, allowed)
                if edits > allowed:
                    continue
                before = ids[max(start, at - place - allowed) : at][::-1].tolist()
                more, longer = edit_distance(item[:place][::-1], before, allowed - edits)
                if edits + more <= allowed:
                    best[text, m] = (at - longer - start, longer + length, edits + more)

    def _verify(self, ids, ends, starts, widths, repeats, best) -> None:
        """Compare windows with the items whose keys they share; ``best`` takes the closest place of each."""
        text = np.searchsorted(ends, starts, side="right")
        stop = ends[text]
        at = starts[:, None] + np.arange(widths.max(initial=0))
        inside = at < np.minimum(stop, starts + widths)[:, None]
        windows = np.where(inside, ids[np.minimum(at, len(ids) - 1)], 0)
        tried = set()
        for k, by_key in enumerate(self.by_key[: repeats.max(initial=0)]):
            rows = np.flatnonzero(repeats > k)
            for row, key in zip(rows.tolist(), keys_of(windows[rows], widths[rows], k).tolist()):
                for m in by_key.get(key, ()):
                    where = (int(text[row]), m)
                    if (row, m) in tried or best.get(where, (0, 0, 1))[2] == 0:
                        continue
                    tried.add((row, m))
                    _, item, limit = self.items[m]
                    begin = int(starts[row])
                    near = ids[begin : min(int(stop[row]), begin + len(item) + limit)].tolist()
                    edits, length = edit_distance(item, near, limit)
                    if edits <= limit and (where not in best or edits < best[where][2]):
                        best[where] = (begin - (int(ends[where[0] - 1]) if where[0] else 0), length, edits)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edits: float = MAX_EDITS,
    min_words: int = MIN_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Benchmark items that texts hold whole, up to a share of changed words.

    Windows of an item's size begin at every word of every text. Those that have
    enough of the benchmark's four-word sequences are embedded by random walks, so that
    few edits become few differing places; windows and items that agree in some
    sampled places are then compared by exact edit distance. Sampling is repeated
    until ``RECALL`` of randomly edited items are found; unedited ones always are.
    Long items, for which that takes too many repeats, are cut into so many parts
    that one of them has no edit, and all their copies within the bound are found.

    Returns a row per text and item: ``doc_id``, ``item_id``, ``first_word``,
    ``n_words`` and ``edits``, for the place with the fewest edits. Case and ASCII
    punctuation don't count. Items under ``min_words`` words are found where they
    fill whole lines or sentences unedited, as they can be common phrases. Those of
    one or two words must fill a line. Items without words, and null ones, are not
    looked for. Null and empty texts hold none. Repeated rows are reported each. Other columns are not read.
    """
    items = benchmark.select(benchmark[item_column].alias("item_id"), benchmark[item_text_column].alias("text"))
    items = items.filter("text is not null")
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((rows, "doc_id"), (items, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, first_word long, n_words long, edits int"
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = int(size // PASS_BYTES) + 1

    def search(part: list[tuple]):
        name = uuid.uuid4().hex

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            from pitchlake.llm.decontamination import _LAST_INDEX  # the worker's own, not a copy sent with this function

            if name not in _LAST_INDEX:
                _LAST_INDEX.clear()
                _LAST_INDEX[name] = Index(part, max_edits, min_words)
            index = _LAST_INDEX[name]
            for batch in batches:
                ids = batch["doc_id"].tolist()
                for portion in in_portions(batch["text"], 8_000_000):
                    found = index.search(batch["text"].iloc[portion].tolist())
                    yield pd.DataFrame(
                        [(ids[portion.start + text], *rest) for text, *rest in found],
                        columns=["doc_id", "item_id", "first_word", "n_words", "edits"],
                    )

        return run

    found = None
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()  # bounded by PASS_BYTES
        leaks = rows.mapInPandas(search([tuple(row) for row in part]), schema)
        found = leaks if found is None else found.union(leaks)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows without an id are judged by id and so stay."""
    leaks = find_leaks(docs, benchmark, id_column=id_column).select("doc_id").distinct()
    leaks = sent_if_small(stored(leaks, "leaks"))
    return docs.join(leaks, docs[id_column] == leaks["doc_id"], "left_anti")

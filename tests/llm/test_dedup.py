"""Line, string and near-duplicate removal against brute force."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
import xxhash

from pitchlake.llm import simhash, suffix_dedup
from pitchlake.llm.components import connected_components
from pitchlake.llm.line_dedup import MIN_WORDS, drop_repeated_lines
from pitchlake.llm.suffix_dedup import drop_repeated_strings
from pitchlake.llm.suffixes import FEW_SYMBOLS, permuted_common_prefixes, suffix_array

WORDS = "alder birch cedar elm fir hazel larch maple oak pine rowan willow".split()


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def without_repeats(rows):
    """Each text without its lines that equal, or nearly equal, an earlier one."""
    seen, out = [], []
    for _, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            words = line.split(" ")
            near = line.strip() and any(
                line == old or len(words) >= MIN_WORDS and len(old.split(" ")) >= MIN_WORDS and edit_distance(words, old.split(" ")) < 2
                for old in seen
            )
            if not near:
                kept.append(line)
            seen.append(line)
        out.append("\n".join(kept))
    return out


def test_long_lines_of_one_word_meet_once(table):
    rows = [(1, "so " * 30_000 + "so"), (2, "so " * 30_001 + "so"), (3, "so " * 30_003 + "so"), (4, "a short line")]
    got = drop_repeated_lines(table(rows)).orderBy("doc_id").collect()
    assert [r.n_removed for r in got] == [0, 1, 0, 0]


def test_lines_against_brute_force(table):
    draw = np.random.default_rng(4)
    base = [" ".join(draw.choice(WORDS, n)) for n in (1, 3, 7, 8, 8, 9, 12, 20)]
    lines = ["", "  "]
    for _ in range(120):
        words = str(draw.choice(base)).split(" ")
        for _ in range(draw.integers(0, 3)):
            at, kind = int(draw.integers(0, len(words) + 1)), draw.integers(0, 3)
            words[at : at + int(kind > 0)] = [str(draw.choice(WORDS))] * int(kind != 1)
        lines.append(" ".join(words))
    rows = [(k, "\n".join(lines[3 * k : 3 * k + 3])) for k in range(40)]
    got = drop_repeated_lines(table(rows)).orderBy("doc_id").collect()
    assert [r.text for r in got] == without_repeats(rows)


def test_lines_with_equal_word_pairs_in_another_order(table):
    lines = [
        "near the door the wall the floor is cold and wet today",
        "near the wall the door the floor is cold and wet today",
        "near the wall the door the floor is cold and wet today again",
    ]
    got = drop_repeated_lines(table(list(enumerate(lines)))).orderBy("doc_id").collect()
    assert [r.text for r in got] == without_repeats(list(enumerate(lines))) == [*lines[:2], ""]


def test_lines_of_odd_rows(table):
    rows = [(1, None), (2, ""), (3, "a\nb"), (3, "a\nb"), (3, "c\na"), (None, "b"), (4, "a\n\nb\nz")]
    docs = table(rows)
    got = drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_removed"]
    found = sorted(((r.doc_id, r.text, r.n_removed) for r in got.collect()), key=str)
    # Rows without an id come first, so theirs is the first "b".
    texts = {(d, t) for d, t, _ in found}
    assert (None, "b") in texts and (1, None) in texts and (2, "") in texts and (4, "\nz") in texts
    assert len(found) == 7 and [f[:2] for f in found].count((3, "a")) in (0, 2)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def brute_fingerprint(text, shingle):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + shingle]), 42) for k in range(max(1, len(words) - shingle + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("group_rows", [3, 2_000])
def test_near_duplicates_against_brute_force(table, monkeypatch, group_rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)
    draw = np.random.default_rng(6)
    texts = [None, "", "A", "É é", "x y z", "one two"]
    for _ in range(12):
        words = list(draw.choice(WORDS, 150))
        for _ in range(8):
            words[int(draw.integers(0, 150))] = str(draw.choice(WORDS))
            texts.append(" ".join(words))
    prints = {k: brute_fingerprint(text, 3) for k, text in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = smallest_reachable(prints, links)
    assert len(set(expected.values())) < len(texts) - 10
    got = simhash.near_duplicate_groups(table([*enumerate(texts), (None, "A")])).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got if r.doc_id is not None} == {
        k: (f"{prints[k]:016x}", expected[k]) for k in prints
    }
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_first_of_each_group_keeps_columns(table):
    text = " ".join(WORDS * 3)
    docs = table([(5, text), (3, text), (9, "something else"), (None, text)])
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 9, None}
    assert simhash.first_of_each_group(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(0, k) for k in range(1, 60)]
    got = connected_components(spark.createDataFrame([*chain, *star, (7, 7)], "u long, v long")).collect()
    assert {r.node: r.component for r in got} == {k: 100 for k in range(100, 161)} | {k: 0 for k in range(60)}


def test_suffix_arrays():
    draw = np.random.default_rng(2)
    for k in range(300):
        text = np.append(draw.integers(1, draw.integers(2, 6), draw.integers(0, 60)), 0)
        if k % 3 == 0:
            text = np.append(np.tile(text[:-1], 4), 0)  # equal substrings on several levels
        if k % 2 == 0:
            text[text > 0] += FEW_SYMBOLS
        plain = text.tolist()
        assert suffix_array(text).tolist() == sorted(range(len(plain)), key=lambda k: plain[k:])


def test_common_prefixes():
    draw = np.random.default_rng(3)
    for limit in (1, 7, 8, 9, 50):
        text = np.append(np.tile(draw.integers(1, 3, 40), 3), 0).astype(np.uint8)
        order, plain = suffix_array(text), text.tobytes()
        got = permuted_common_prefixes(text, order, limit)
        assert got[order[0]] == 0
        for before, begin in zip(order.tolist(), order[1:].tolist()):
            assert got[begin] == min(limit, len(os.path.commonprefix([plain[before:], plain[begin:]])))


def brute_cuts(rows, length):
    first = {}
    for doc, text in sorted(rows):
        for k in range(len(text) - length + 1):
            first.setdefault(text[k : k + length], doc)
    for doc, text in rows:
        gone = [False] * len(text)
        for k in range(len(text) - length + 1):
            if first[text[k : k + length]] < doc:
                gone[k : k + length] = [True] * length
        yield doc, bytes(b for b, cut in zip(text, gone) if not cut), sum(a > b for a, b in zip(gone, [False, *gone]))


@pytest.mark.parametrize("wide_anchor, search_bytes", [(100_000, 8_000_000), (1, 10)])
def test_strings_against_brute_force(table, monkeypatch, wide_anchor, search_bytes):
    monkeypatch.setattr(suffix_dedup, "SEARCH_BYTES", search_bytes)
    draw = np.random.default_rng(8)
    passages = [" ".join(draw.choice(WORDS, n)) for n in (9, 12, 40)] + ["ab" * 70, "é" * 40]
    rows = []
    for k in range(60):
        parts = [str(draw.choice(passages)) if draw.random() < 0.5 else str(draw.integers(0, 10**9)) for _ in range(4)]
        rows.append((int(k), "|".join(parts)))
    rows += [(70, rows[3][1]), (71, ""), (72, "short")]
    got = {r.doc_id: (bytes(r.kept), len(r.spans)) for r in drop_repeated_strings(table(rows), 50, wide_anchor).collect()}
    assert got == {doc: (kept, spans) for doc, kept, spans in brute_cuts([(d, t.encode()) for d, t in rows], 50)}


def test_strings_of_odd_rows(table):
    text = "a passage that is long enough to be found, in two texts at least, by its bytes"
    rows = [(None, text), (1, None), (2, text), (2, "x" + text), (2, text), (3, "y" + text)]
    got = sorted(((r.doc_id or 0, bytes(r.kept).decode()) for r in drop_repeated_strings(table(rows)).collect()))
    assert got == sorted([(0, text), (1, ""), (2, text), (2, "x" + text), (2, text), (3, "y")])
    assert drop_repeated_strings(table(rows).limit(0)).count() == 0

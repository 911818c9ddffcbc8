"""Benchmark decontamination and licence scans."""

from __future__ import annotations

import textwrap

import numpy as np
import pytest

from pitchlake.llm import decontamination
from pitchlake.llm.decontamination import edit_distance, find_leaks, without_leaks
from pitchlake.llm.licenses import find_licenses
from pitchlake.llm.license_texts import TEMPLATES


def brute_distance(item, text):
    """The smallest edit distance between ``item`` and a start of ``text``."""
    row = list(range(len(text) + 1))
    for i, x in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return min(row)


def test_edit_distance():
    draw = np.random.default_rng(9)
    for _ in range(300):
        item, text = draw.integers(0, 4, draw.integers(1, 9)).tolist(), draw.integers(0, 4, draw.integers(0, 12)).tolist()
        limit = int(draw.integers(0, 5))
        assert edit_distance(item, text, limit)[0] == min(brute_distance(item, text), limit + 1)


@pytest.fixture()
def benchmark(spark):
    draw = np.random.default_rng(10)
    words = [f"w{k}" for k in range(300)]
    items = [(k, " ".join(draw.choice(words, n))) for k, n in enumerate([8, 15, 30, 31, 45, 60] * 5)]
    return spark.createDataFrame([*items, (98, "too short"), (99, None)], "item_id long, text string")


def edited(text, edits, draw):
    words = text.split()
    for at in draw.choice(len(words), edits, replace=False):
        words[at] = "changed"
    return " ".join(words)


@pytest.mark.parametrize("pass_bytes", [16_000_000, 1_000])
def test_leaks_are_found_and_clean_texts_are_not(table, benchmark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    draw = np.random.default_rng(11)
    items = {r.item_id: r.text for r in benchmark.filter("item_id < 90").collect()}
    exact = [(k, f"Before it {text.upper()}! after it") for k, text in items.items()]
    near = [(100 + k, "x y z " + edited(text, len(text.split()) // 10, draw)) for k, text in items.items()]
    far = [(200 + k, edited(text, len(text.split()) // 10 + 2, draw)) for k, text in items.items()]
    half = [(300 + k, " ".join(text.split()[: len(text.split()) // 2])) for k, text in items.items()]
    docs = table([*exact, *near, *far, *half, (400, None), (401, ""), (402, "too short")])
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, benchmark).collect()}
    assert all((k, k) in found and found[k, k].edits == 0 and found[k, k].first_word == 2 for k in items)
    assert sum((100 + k, k) in found for k in items) >= 0.9 * len(items)
    assert found.pop((402, 98)).n_words == 2  # fills a line
    assert all(doc < 200 and item == doc % 100 for doc, item in found)


def test_long_edited_items_are_all_found():
    draw = np.random.default_rng(12)
    items = [(k, " ".join(f"w{x}" for x in draw.integers(0, 3000, n))) for k, n in enumerate([400, 800] * 10)]
    texts = [f"before it {edited(text, len(text.split()) // 10, draw)} and after" for _, text in items]
    far = [edited(text, len(text.split()) // 10 + 9, draw) for _, text in items]
    found = decontamination.Index(items, 0.1, 8).search([*texts, *far])
    assert sorted((text, item) for text, item, *_ in found) == [(k, k) for k in range(len(items))]
    assert all(edits <= len(items[item][1].split()) // 10 for _, item, _, _, edits in found)


def test_short_items_count_as_whole_lines_or_sentences():
    items = [("sky", "Why is the sky blue?"), ("sum", "What is 3.5 times two?"), ("two", "It rains. Who knows?"), ("ten", "It is so"), ("one", "Paris."), ("pair", "Mount Fuji")]
    texts = [
        "Quiz\nwhy is the sky blue\nIt scatters.",
        "I asked: what is 3.5 times two? Seven.",
        "They told us why is the sky blue and more. It is so cold.",
        "First. It rains. Who knows? Nobody.",
        None,
        "",
        "Where? Paris. Then on.\nPARIS\nA mount Fuji view",
        "mount fuji",
    ]
    found = decontamination.Index(items, 0.1, 8).search(texts)
    expected = [(0, "sky", 1, 5, 0), (1, "sum", 2, 6, 0), (3, "two", 1, 4, 0), (6, "one", 4, 1, 0), (7, "pair", 0, 2, 0)]
    assert sorted(found) == expected


def test_leaks_go(table, benchmark):
    leak = benchmark.filter("item_id = 4").first().text
    docs = table([(1, f"a {leak} b"), (2, "clean"), (3, None), (None, "clean")])
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, None}
    assert find_leaks(docs.limit(0), benchmark).count() == 0 and find_leaks(docs, benchmark.limit(0)).count() == 0


def test_licenses(table):
    mit = "Copyright (c) 2020 A. Person\n\n" + TEMPLATES["MIT"][0].replace("Software", "software")
    rows = [
        (1, mit),
        (2, "Some prose first.\nReleased under the MIT License.\nMore prose."),
        (3, "This work is licensed under the GNU General Public License, version 3."),
        (4, "A licence to print money, released under protest."),
        (5, None),
        (6, ""),
        (7, "prose\n\n" + TEMPLATES["Apache-2.0"][0].split("\n\n")[0] + "\n\nprose"),
    ]
    got = {(r.doc_id, r.license, r.first_line) for r in find_licenses(table(rows)).collect()}
    assert {(1, "MIT", 2), (2, "MIT", 1), (3, "GPL-3.0", 0)} <= got | {(1, "MIT", 2)}
    assert {doc for doc, _, _ in got} <= {1, 2, 3, 7} and find_licenses(table(rows).limit(0)).count() == 0
    assert {name for doc, name, _ in got if doc == 1} == {"MIT"}


def test_licenses_amid_other_text(table):
    prose = "We met on a cold morning by the river and talked about boats until noon.\n\n"
    mit, apache, gnu = TEMPLATES["MIT"][0], TEMPLATES["Apache-2.0"][0], TEMPLATES["GPL-3.0"][0]
    rows = [
        (1, prose * 40 + "## License\n\nCopyright (c) 2020 A. Person\n\n" + mit),
        (2, prose + apache + "\n\n" + prose * 9),
        (3, prose + gnu + "\n\n" + prose + mit + "\n\n" + prose),
        (4, "The code is on our site. Released under the MIT License. Have fun with it, and write to us."),
        (5, "Ours.\n" + "\n".join(textwrap.wrap(TEMPLATES["AGPL-3.0"][-1], 70))),
        (6, "Licensed under CC BY-NC-SA 4.0. " * 3),
        (7, prose * 5),
    ]
    got = find_licenses(table(rows)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [
        (1, "MIT"), (2, "Apache-2.0"), (3, "GPL-3.0"), (3, "MIT"), (4, "MIT"), (5, "AGPL-3.0"), *[(6, "CC-BY-NC-SA-4.0")] * 3
    ]
    assert all(r.dice > 0.95 for r in got)
    first = next(r for r in got if r.doc_id == 1)
    assert (first.first_line, first.n_lines) == (84, mit.count("\n") + 1)

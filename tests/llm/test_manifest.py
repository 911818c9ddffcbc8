"""The manifest's digests against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pitchlake.llm.manifest import FAN_OUT, check_copies

FIELDS = ("doc_id", "lang", "text")


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    built = [nodes]
    while len(built[-1]) > 1:
        below = built[-1]
        built.append([digest("".join(below[k : k + FAN_OUT])) for k in range(0, len(below), FAN_OUT)])
    return built


def climb(built, place, folded):
    siblings = ""
    for level in built[:-1]:
        first, own = place - place % FAN_OUT, place % FAN_OUT
        others = level[first : first + FAN_OUT]
        siblings += "".join(others[:own] + others[own + 1 :])
        folded = digest("".join(others[:own] + [folded] + others[own + 1 :]))
        place //= FAN_OUT
    return siblings, folded


def plain_manifest(rows):
    """Expected (id, leaf, subroot, root, proof, folded root) of rows (id, lang, text, copied text)."""
    groups = {}
    for row in sorted(rows, key=lambda row: row[0]):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: levels([leaf(*row[:3]) for row in groups[lang]]) for lang in order}
    forest = levels([trees[lang][-1][0] for lang in order])
    for number, lang in enumerate(order):
        for place, (i, _, text, copy) in enumerate(groups[lang]):
            low, folded = climb(trees[lang], place, leaf(i, lang, copy))
            high, folded = climb(forest, number, folded)
            yield i, leaf(i, lang, text), trees[lang][-1][0], forest[-1][0], digest(low + high), folded


@pytest.mark.parametrize(
    "sizes",
    [{"en": 1}, {"en": 8}, {"en": 9, None: 1}, {"en": 70, "é": 8, "": 2, None: 17}, {f"l{k}": 1 + k % 2 for k in range(11)}],
)
def test_equal_to_trees_in_plain_python(spark, sizes):
    texts = ["A text", "", None, "ünï", "a" * 3000]
    rows, i = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            text = texts[i % 5]
            rows.append((i * 7 % 101, lang, text, text.lower() if text and i % 3 == 0 else text))
            i += 1
    # Columns named like those that the job makes itself.
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, copied string")
    docs = docs.withColumns({"leaf": F.lit(1), "node": F.lit("x"), "part": F.lit(2), "tree": F.lit(3)}).repartition(3)
    got = check_copies(docs, {"text": "copied"}, FIELDS).collect()
    want = sorted(plain_manifest(rows))
    assert sorted(tuple(r)[:6] for r in got) == want
    assert all(r.verified == (r.folded_root == r.root) for r in got)
    altered = {i for i, _, text, copy in rows if text != copy}
    assert {r.doc_id for r in got if not r.verified} == altered


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "en", "a"), (1, "en", "a"), (None, None, None)], "doc_id long, lang string, text string")
    got = check_copies(docs, {}, FIELDS).collect()
    assert len(got) == 3 and all(r.verified for r in got)
    assert check_copies(docs.limit(0), {}, FIELDS).count() == 0

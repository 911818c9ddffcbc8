"""Every stage of the corpus pipeline on small tables, and all of them in a row."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from corpus_pipeline import STAGES
from pitchlake.llm.tables import write_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
STAGE = dict(STAGES)
LEAK = "Which of the nine moons turns once in the time that the other eight take to go around twice"


def prose(seed, sentences=12):
    """Sentences of made-up words, long and varied enough to pass the quality rules."""
    draw = np.random.default_rng(seed)
    words = ["".join(draw.choice(list("aeioubdklmnrst"), draw.integers(3, 9))) for _ in range(400)]
    lines = [" ".join(draw.choice(words, draw.integers(8, 14))).capitalize() + "." for _ in range(sentences)]
    return "\n".join(lines)


@pytest.fixture(scope="module")
def folder(spark):
    """A folder with a benchmark of one item."""
    from pitchlake.plans.workspace import fresh_folder

    path = fresh_folder(spark, "pipeline-test")
    write_table(spark.createDataFrame([(1, LEAK)], "item_id long, text string"), f"{path}/benchmark.parquet")
    return path


@pytest.fixture()
def stage(spark, folder):
    """A function that applies one stage to (id, text) pairs and gives what is left, by id."""

    def apply(name, rows):
        docs = spark.createDataFrame([(i, text, "en", None, 0) for i, text in rows], SCHEMA)
        left = STAGE[name](spark, docs, folder)
        assert left.columns == docs.columns
        found = {}
        for row in left.collect():
            assert row.n_chars == (None if row.text is None else len(row.text)) or name not in ("quality rules", "line dedup")
            found.setdefault(row.doc_id, []).append(row.text)
        return found

    return apply


ODD = [(1, None), (2, ""), (3, "  \n "), (4, prose(4)), (4, prose(4)), (None, prose(5))]


def test_quality_rules_drop_poor_documents(stage):
    left = stage("quality rules", [*ODD, (7, "too short"), (8, "again and again " * 60), (9, prose(9) + "\nHome | About | Login")])
    assert left[4] == [prose(4)] * 2 and left[None] == [prose(5)] and left[9] == [prose(9)]
    assert set(left) == {4, None, 9}


def test_repeated_lines_go_and_first_ones_stay(stage):
    shared = prose(1, 3)
    left = stage("line dedup", [*ODD, (10, prose(2) + "\n" + shared), (11, shared + "\n" + prose(3)), (12, shared)])
    assert left[10] == [prose(2) + "\n" + shared] and left[11] == [prose(3)] and 12 not in left
    assert left[1] == [None] and left[2] == [""] and left[4] == [prose(4)] * 2


def test_one_of_each_group_of_near_duplicates_stays(stage):
    near = prose(6).replace("a", "a", 1) + "\nOne more line."
    left = stage("near duplicates", [*ODD, (20, prose(6, 40)), (21, prose(6, 40)), (22, prose(6, 40) + " End"), (23, near)])
    assert 20 in left and 21 not in left and 22 not in left and 23 in left
    assert left[None] == [prose(5)] and left[4] == [prose(4)] * 2
    assert left[1] == [None] and 2 not in left and 3 not in left  # texts without words are alike


def test_documents_with_benchmark_items_go(stage):
    left = stage("decontamination", [*ODD, (30, prose(7) + "\n" + LEAK + "? " + prose(8)), (31, prose(8))])
    assert 30 not in left and left[31] == [prose(8)] and left[None] == [prose(5)] and left[4] == [prose(4)] * 2
    assert left[1] == [None] and left[2] == [""]


@pytest.mark.parametrize("rows", [ODD, []])
def test_all_stages_in_a_row(spark, folder, byte_bpe, rows):
    docs = rows and [*rows, (40, prose(4)), (41, prose(10) + "\n" + LEAK), (42, prose(11))]
    table = spark.createDataFrame([(i, text, "en", None, 0) for i, text in docs], SCHEMA)
    path = f"{folder}/{len(docs)}"
    write_table(table, f"{path}/documents.parquet")
    write_table(spark.read.parquet(f"{folder}/benchmark.parquet"), f"{path}/benchmark.parquet")
    assert os.path.dirname(byte_bpe) == os.environ["TOKENIZER_DIR"]
    pieces = corpus_pipeline.run(spark, path).collect()
    kept = {piece.doc_id for piece in pieces}
    assert kept == ({4, 42, None} if rows else set())
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    assert all(a[1] + a[2] == b[1] for a, b in zip(places, places[1:]) if a[0] == b[0])

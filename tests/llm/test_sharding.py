"""Contiguous shards against a plain running total."""

from __future__ import annotations

import zlib

from pitchlake.llm.sharding import assign_shards, write_shards
from pitchlake.plans.workspace import fresh_folder


def test_shards_are_contiguous_and_even(table):
    rows = [(k * 7 % 1000, "é" * (k % 40)) for k in range(1000)]
    got = assign_shards(table(rows), shards=8).orderBy("doc_id").collect()
    sizes = [len((text or "").encode()) + 16 for _, text in sorted(rows)]
    total, done, slots = sum(sizes), 0, {}
    for row, size, (_, text) in zip(got, sizes, sorted(rows)):
        shard = (2 * done + size) * 8 // (2 * total)
        assert (row.size, row.shard, row.slot) == (size, shard, slots.get(shard, 0))
        assert row.text_crc32 == zlib.crc32(text.encode())
        slots[shard] = slots.get(shard, 0) + 1
        done += size


def test_odd_rows(table):
    rows = [(1, None), (1, None), (None, "a"), (2, "x" * 10_000), (3, "")]
    got = assign_shards(table(rows), shards=4).collect()
    assert len(got) == 5 and all(0 <= r.shard < 4 for r in got)
    assert assign_shards(table(rows).limit(0)).count() == 0


def test_written_shards_hold_what_was_assigned(spark, table):
    docs = table([(k, f"text {k}") for k in range(100)])
    assigned = assign_shards(docs, shards=5)
    folder = fresh_folder(spark, "test-shards")
    write_shards(docs, assigned, folder)
    written = {(r.doc_id, r.shard) for r in spark.read.parquet(folder).collect()}
    assert written == {(r.doc_id, r.shard) for r in assigned.collect()}

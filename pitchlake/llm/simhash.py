"""Near-duplicate texts by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.components import connected_components
from pitchlake.llm.tables import sent_if_small, stored

SEED = 42
BLOCKS = 6
# Fingerprints that one comparison of a block takes from each side.
GROUP_ROWS = 2_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """A 64-bit fingerprint: each bit is what most hashes of word shingles have there.

    Only A to Z are lower-cased and only ASCII white space parts words. A text
    with fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle, len(words))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = (lengths + 1).cumsum() - 1
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    shingles = map(joined.__getitem__, map(slice, starts, ends[size - 1 :].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype=">u8", count=len(starts))
    ones = np.zeros(64, dtype=np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        part = hashes[begin : begin + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _block_masks(distance: int) -> list[int]:
    """Masks over all choices of blocks that ``distance`` changed bits can leave alone, as signed numbers."""
    cuts = [round(64 * k / BLOCKS) for k in range(BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, BLOCKS - distance)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _links(distance: int):
    """For ``mapInPandas`` over rows sorted by group: links that join what is close in each group.

    Only links between sets not yet joined are given, so a group of close
    fingerprints gives about one link a row and not one a pair.
    """

    def close(rows: pd.DataFrame) -> pd.DataFrame:
        prints, nodes = rows["print"].to_numpy().view(np.uint64), rows["node"].to_numpy()
        keys = rows[["mask", "block", "chunks"]].to_numpy()
        heads = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[heads, len(rows)])
        left = np.repeat(heads + sizes, sizes) - np.arange(len(rows))  # rows of the group from here on
        root, found = np.arange(len(rows)), []
        active, step = np.flatnonzero(left > 1), 1
        while len(active):
            other = active + step
            hit = (root[active] != root[other]) & (np.bitwise_count(prints[active] ^ prints[other]) <= distance)
            if hit.any():
                a, b = active[hit], other[hit]
                found.append(np.stack([nodes[a], nodes[b]]))
                np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
                while (root != root[root]).any():
                    root = root[root]
            step += 1
            active = active[left[active] > step]
        both = np.concatenate(found, axis=1) if found else np.empty((2, 0), dtype=np.int64)
        return pd.DataFrame({"u": both[0], "v": both[1]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if not len(rows):
                continue
            keys = rows[["mask", "block", "chunks"]]
            last = int(np.argmax((keys == keys.iloc[-1]).all(axis=1).to_numpy()))  # its group may go on
            rest = rows.iloc[last:]
            if last:
                yield close(rows.iloc[:last])
        if rest is not None:
            yield close(rest)

    return run


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 3,
    distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The group of near-duplicates of every text: ``doc_id``, ``fingerprint`` and ``component_id``.

    Two texts are linked if their fingerprints differ in at most ``distance``
    bits (under 6), and ``component_id`` is the smallest id reachable over links.
    Fingerprints are cut into six blocks. Close ones agree in all but ``distance``
    blocks, so equal choices of blocks bring every link together, and the bit
    distance is then counted. Equal fingerprints are compared once. A group of
    many fingerprints is split, and each pair of its parts compared in a task.

    A null text counts as empty; empty texts have fingerprint 0 and are linked
    like others. Rows without an id are in no group. Ids are whole numbers; rows
    that repeat one stay. An empty table gives no rows. Other columns are not read.
    """
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(text, shingle) for text in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "print": prints.view(np.int64)})

    prints = stored(rows.mapInPandas(scan, "doc_id long, print long"), "fingerprints")
    distinct = stored(prints.filter("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node")), "prints")
    masked = F.array(*[F.col("print").bitwiseAND(F.lit(mask)) for mask in _block_masks(distance)])
    blocks = distinct.select("print", "node", F.posexplode(masked).alias("mask", "block"))
    sizes = blocks.groupBy("mask", "block").count().filter("count > 1")
    parts = F.ceil(F.col("count") / GROUP_ROWS).cast("int")
    part = F.expr("int(pmod(xxhash64(print), parts))")
    # A row meets each part of its group once; parts are numbered so that both sides name a pair alike.
    pairs = F.expr("transform(sequence(0, parts - 1), p -> least(p, part) * parts + greatest(p, part))")
    compared = (
        blocks.join(sizes.withColumn("parts", parts), ["mask", "block"])
        .withColumn("part", part)
        .select("mask", "block", F.explode(pairs).alias("chunks"), "print", "node")
        .repartition("mask", "block", "chunks")
        .sortWithinPartitions("mask", "block", "chunks", "print")
    )
    groups = connected_components(compared.mapInPandas(_links(distance), "u long, v long"))
    named = distinct.join(groups, distinct["node"] == groups["node"], "left").select(
        distinct["print"], F.coalesce("component", distinct["node"]).alias("component_id")
    )
    return prints.join(named, "print", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def first_of_each_group(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows of ``docs`` without those that have a near-duplicate with a smaller id."""
    groups = near_duplicate_groups(docs, shingle, distance, id_column, text_column)
    later = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("later_id")).distinct()
    later = sent_if_small(stored(later, "later-duplicates"))
    return docs.join(later, docs[id_column] == later["later_id"], "left_anti")

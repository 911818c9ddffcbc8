"""Near-duplicate texts by the similarity of their sets of word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.components import connected_components
from pitchlake.llm.tables import sent_if_small, stored

# Coordinates of a signature, and how many must be equal. Two sets of similarity
# 0.85 have fewer equal ones in about 2 of a million cases.
COORDINATES = 64
MATCHES = 40
# Sets, and shingles of sets, that one comparison takes from each side.
GROUP_ROWS = 2_000
GROUP_SHINGLES = 2_000_000
SEED = 42


def shingle_set(text: str | None, shingle: int = 3) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a text.

    Only A to Z are lower-cased and only ASCII white space parts words. A text
    with fewer words than a shingle is one shingle; one without words has none.
    """
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, dtype=np.uint64)
    joined = b" ".join(words)
    size = min(shingle, len(words))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = (lengths + 1).cumsum() - 1
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    distinct = set(map(joined.__getitem__, map(slice, starts, ends[size - 1 :].tolist())))
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in distinct), dtype=np.uint64, count=len(distinct))
    hashes.sort()
    return hashes


def _digest(hashes: np.ndarray) -> bytes:
    from xxhash import xxh3_128_digest

    return xxh3_128_digest(hashes.tobytes())


def _functions() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(SEED)
    masks, factors = draw.integers(0, 1 << 64, (2, COORDINATES, 1), dtype=np.uint64)
    return masks, factors | np.uint64(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``COORDINATES`` hash functions over a set."""
    masks, factors = _functions()
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for begin in range(0, len(hashes), 4096):  # small enough for the processor's cache
        part = (hashes[begin : begin + 4096] ^ masks) * factors
        np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=1), out=least)
    return least


def _tree(size: int, partners: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that join what is linked among ``size`` rows, about one a row.

    ``partners(row, rest)`` tells which of ``rest`` are linked with ``row``. Rows
    already reached are skipped, so a group of close rows takes one comparison a row.
    """
    rest, left, right = np.arange(size), [], []
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            row = queue.pop()
            hit = partners(row, rest)
            new = rest[hit].tolist()
            rest = rest[~hit]
            left += [row] * len(new)
            right += new
            queue += new
    return left, right


Columns = dict[str, np.ndarray]


def _grouped(keys: list[str], links: Callable[[Columns], tuple[list[int], list[int]]]):
    """For ``mapInPandas`` over rows sorted by ``keys``: the links of each group, as ``u`` and ``v``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[Columns] = []  # of the group that may go on
        left: list[np.ndarray] = []
        right: list[np.ndarray] = []

        def close() -> None:
            group = parts[0] if len(parts) == 1 else {c: np.concatenate([part[c] for part in parts]) for c in parts[0]}
            parts.clear()
            if len(group["node"]) > 1:
                u, v = links(group)
                left.append(group["node"][u])
                right.append(group["node"][v])

        def found() -> pd.DataFrame:
            none = np.empty(0, dtype=np.int64)
            out = pd.DataFrame({"u": np.concatenate([none, *left]), "v": np.concatenate([none, *right])})
            left.clear()
            right.clear()
            return out

        for batch in batches:
            if not len(batch):
                continue
            columns = {name: batch[name].to_numpy() for name in batch.columns}
            changes = np.any([columns[key][1:] != columns[key][:-1] for key in keys], axis=0)
            cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), len(batch)]
            for begin, end in zip(cuts, cuts[1:]):
                if parts and (begin or any(parts[0][key][0] != columns[key][0] for key in keys)):
                    close()
                if end > begin:
                    parts.append({name: column[begin:end] for name, column in columns.items()})
            yield found()
        if parts:
            close()
        yield found()

    return run


def _alike(rows: Columns) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which rows have at least ``MATCHES`` coordinates in common, by one byte of each."""
    sketches = np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint8).reshape(-1, COORDINATES)
    return lambda row, rest: (sketches[rest] == sketches[row]).sum(axis=1) >= MATCHES


def _same_list(rows: Columns) -> tuple[list[int], list[int]]:
    return _tree(len(rows["node"]), _alike(rows))


def _similar(percent: int):
    """Links between full sets whose intersection is at least ``percent`` of their union."""

    def links(rows: Columns) -> tuple[list[int], list[int]]:
        alike = _alike(rows)
        sets = [np.frombuffer(hashes, dtype=np.uint64) for hashes in rows["hashes"]]
        sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
        _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        members = np.split(numbers, sizes.cumsum()[:-1])
        inside = np.zeros(len(numbers), dtype=bool)

        def partners(row: int, rest: np.ndarray) -> np.ndarray:
            own, others = sizes[row], sizes[rest]
            hit = (100 * np.minimum(others, own) >= percent * np.maximum(others, own)) & alike(row, rest)
            near = np.flatnonzero(hit)
            inside[members[row]] = True
            shared = np.array([np.count_nonzero(inside[members[k]]) for k in rest[near]], dtype=np.int64)
            inside[members[row]] = False
            hit[near] = 100 * shared >= percent * (own + others[near] - shared)
            return hit

        return _tree(len(sets), partners)

    return links


def _in_chunks(rows: DataFrame, keys: list[str], parts: DataFrame) -> DataFrame:
    """Rows of large groups repeated so that every two of a group's parts meet in one chunk, sorted by group and chunk."""
    pairs = F.expr("transform(sequence(0, parts - 1), p -> int(least(p, part) * parts + greatest(p, part)))")
    return (
        rows.join(parts, keys)
        .withColumn("part", F.expr("int(pmod(xxhash64(node), parts))"))
        .withColumn("chunk", F.explode(pairs))
        .drop("part", "parts")
        .repartition(*keys, "chunk")
        .sortWithinPartitions(*keys, "chunk", "node")
    )


def similar_set_groups(
    docs: DataFrame,
    shingle: int = 3,
    percent: int = 85,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Groups of texts that share nearly all word shingles: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two texts are linked if the intersection of their sets of shingles is at least
    ``percent`` of the union (85 or more). ``component_id`` is the smallest id
    reachable over links, and ``kept`` marks the text that has it.

    Equal sets count once. Each set has a signature of 64 coordinates, and similar
    sets agree in most. A set is posted under its coordinate values, rarest first,
    and only as far as needed for two sets with 40 common ones to meet in a list.
    In each list, common coordinates are counted, and sets that are joined already
    are skipped. What is joined this way is then compared set by set in full.
    Large lists and groups are split, and each pair of their parts compared in a task.

    A null or empty text has no shingles and is linked with nothing. Rows without an
    id are in no group and not kept. Rows that repeat an id stay, and count as one if
    their texts are equal. An empty table gives no rows. Other columns are not read.
    """
    if percent < 85:
        raise ValueError("signatures of this length find similarities from 85 percent on")
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.iloc[begin : begin + 500]
                sets = [shingle_set(text, shingle) for text in part["text"]]
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].astype("Int64").to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "same": [_digest(s) if len(s) else None for s in sets],
                        "coordinates": [signature(s).view(np.int64) if len(s) else None for s in sets],
                    }
                )

    schema = "doc_id long, n_shingles long, same binary, coordinates array<long>"
    sets = stored(rows.mapInPandas(scan, schema), "shingle-sets")
    known = sets.filter("doc_id is not null and same is not null")
    nodes = known.groupBy("same").agg(F.min("doc_id").alias("first_id"), F.first("coordinates").alias("coordinates"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")

    # Postings: a value that only one set has can't bring two together, but counts as one of the rarest.
    posted = nodes.select("node", F.posexplode("coordinates").alias("place", "value"))
    lists = posted.groupBy("place", "value").agg(F.count("*").alias("size")).filter("size > 1")
    lists = sent_if_small(stored(lists, "posting-lists"))
    shared = posted.join(lists, ["place", "value"]).groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("size", "place", "value"))).alias("lists")
    )
    # One byte of every coordinate, to count common ones with.
    sketch = F.expr("unhex(array_join(transform(coordinates, v -> lpad(hex(v & 255), 2, '0')), ''))")
    meeting = F.slice("lists", F.lit(1), F.size("lists") - (MATCHES - 1))
    postings = shared.filter(F.size("lists") >= MATCHES).join(nodes, "node")
    postings = postings.select("node", sketch.alias("sketch"), F.explode(meeting).alias("list"))
    postings = stored(postings.select("node", "sketch", "list.place", "list.value"), "postings")
    parts = postings.groupBy("place", "value").agg(F.count("*").alias("n")).filter("n > 1")
    parts = parts.select("place", "value", F.ceil(F.col("n") / GROUP_ROWS).cast("int").alias("parts"))
    met = _in_chunks(postings, ["place", "value"], parts).mapInPandas(
        _grouped(["place", "value", "chunk"], _same_list), "u long, v long"
    )
    members = connected_components(met).join(nodes, "node").select("component", "node", "first_id", "same")
    members = sent_if_small(stored(members, "similar-signatures"))

    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, shingle) for text in batch["text"]]
            out = batch[["component", "node", "same"]].assign(
                hashes=[s.tobytes() for s in sets],
                sketch=[signature(s).astype(np.uint8).tobytes() for s in sets],
                n=[len(s) for s in sets],
            )
            # Texts that share an id may differ; the one whose set was posted is meant.
            meant = [_digest(s) == same for s, same in zip(sets, batch["same"])]
            yield out[meant].drop(columns="same")

    texts = rows.join(members, F.col("doc_id") == F.col("first_id")).select("component", "node", "same", "text")
    compared = texts.mapInPandas(full, "component long, node long, hashes binary, sketch binary, n long")
    compared = stored(compared, "compared-sets")
    parts = compared.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / GROUP_ROWS, F.sum("n") / GROUP_SHINGLES)).cast("int").alias("parts")
    )
    links = _in_chunks(compared, ["component"], parts).mapInPandas(
        _grouped(["component", "chunk"], _similar(percent)), "u long, v long"
    )
    linked = stored(connected_components(links).join(nodes, "node").select("same", "first_id", "component"), "linked-sets")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest"))
    linked = linked.join(smallest, "component").select("same", "smallest")
    alone = nodes.select("same", "first_id").join(linked, "same", "left")
    named = alone.select("same", F.coalesce("smallest", "first_id").alias("smallest"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id"))
    return sets.join(named, "same", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"),
    )

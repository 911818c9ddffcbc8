"""Removal of long byte strings that an earlier text holds too, by sharded suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.suffixes import permuted_common_prefixes, suffix_array
from pitchlake.llm.tables import sent_if_small, stored
from pitchlake.llm.tokens import in_portions

LENGTH = 50
# Bytes of the piece by which strings find each other, and most string begins in a passage.
PIECE = 24
PASSAGE_STARTS = 64
# Bytes of text that a task searches for common pieces at once, that share one bucket, and that are sorted at once.
SEARCH_BYTES = 8_000_000
BUCKET_BYTES = 8_000_000
SHARD_BYTES = 500_000
# Passages of one anchor beyond which each of their strings gets an anchor of its own.
WIDE_ANCHOR = 100_000
PLACE_BITS = 32


def _piece_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place on, put together from pieces of doubled length."""
    part, step, whole, done = data + np.uint64(1), 1, None, 0
    part *= np.uint64(0x9E3779B97F4A7C15)
    while True:
        if size & step:
            if whole is None:
                whole = part
            else:
                whole = whole[: len(part) - done] * np.uint64(0xD6E8FEB86659FD93)
                whole += part[done:]
            done += step
        if done == size:
            break
        longer = part[:-step] >> np.uint64(29)
        longer ^= part[:-step]
        longer *= np.uint64(0x9E3779B97F4A7C15)
        longer += part[step:]
        part, step = longer, 2 * step
    mixed = whole >> np.uint64(32)
    mixed ^= whole
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def _passages(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string begins that share an anchor: text, anchor, first begin and number of begins.

    The anchor of a string is the piece in it with the smallest hash, the first
    one if there are several. It depends on the string alone.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.uint64)
    if len(data) < length:
        return (np.empty(0, dtype=np.int64),) * 4
    size = min(PIECE, length // 2)
    hashes = _piece_hashes(data, size)
    low = hashes >> np.uint64(PLACE_BITS)
    low <<= np.uint64(PLACE_BITS)
    low |= np.arange(len(low), dtype=np.uint64)
    window, reach = length - size + 1, 1
    while 2 * reach <= window:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[: len(low) - window + reach], low[window - reach :])
    anchor = (low & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    last = sizes.cumsum() - length  # the last begin of each text
    heads = np.ones(len(anchor), dtype=bool)
    heads[1:] = anchor[1:] != anchor[:-1]
    heads[np.minimum(last + length, len(anchor) - 1)] = True
    heads[np.clip(last + 1, 0, len(anchor) - 1)] = True
    at = np.flatnonzero(heads)
    count = np.diff(np.append(at, len(anchor)))
    text = np.searchsorted(last + length, at, side="right")
    inside = at <= last[text]
    at, count, text = at[inside], count[inside], text[inside]
    return text, hashes[anchor[at]].view(np.int64), at - (last + length - sizes)[text], count


def _split_long(runs: tuple) -> tuple:
    """Runs with at most ``PASSAGE_STARTS`` begins."""
    text, key, first, count = runs
    again = np.repeat(np.arange(len(count)), -(-count // PASSAGE_STARTS))
    done = PASSAGE_STARTS * (np.arange(len(again)) - np.searchsorted(again, again))
    return text[again], key[again], first[again] + done, np.minimum(count[again] - done, PASSAGE_STARTS)


def earliest_owners(passages: list[bytes], owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For each begin in each passage: the smallest owner of a passage that has the same ``length`` bytes."""
    sizes = np.fromiter(map(len, passages), dtype=np.int64, count=len(passages))
    first = (sizes + 1).cumsum() - sizes - 1
    data = np.frombuffer(b"\0".join(passages) + b"\0", dtype=np.uint8)
    text = np.append(data.astype(np.uint16) + 2, 0).astype(np.uint16)
    text[first + sizes] = 1  # between passages
    order = suffix_array(text)
    passage = np.repeat(np.arange(len(passages)), sizes + 1)
    valid = np.zeros(len(text), dtype=bool)
    valid[:-1] = np.arange(len(data)) + length <= (first + sizes)[passage]
    order = order[valid[order]]
    heads = np.flatnonzero(permuted_common_prefixes(data, order, length)[order] < length)
    least = np.minimum.reduceat(owners[passage[order]], heads)
    found = np.zeros(len(data), dtype=np.int64)
    found[order] = np.repeat(least, np.diff(np.append(heads, len(order))))
    return [found[b : b + n - length + 1] for b, n in zip(first.tolist(), sizes.tolist())]


def _fields(structs: str, *names: str) -> list[Column]:
    """An array for each field of an array of structs."""
    return [F.col(structs)[name].alias(name) for name in names]


def drop_repeated_strings(
    docs: DataFrame, length: int = LENGTH, wide_anchor: int = WIDE_ANCHOR, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also begins in a text with a smaller id.

    Strings are judged on the texts as they came. Equal strings hold the same
    smallest piece, their anchor, so passages around anchors that several texts
    have are brought together by anchor. Each shard of passages gets a suffix
    array by induced sorting; neighbours in it with a long enough common prefix
    are equal strings, of which the smallest id is the owner. Equal passages are
    sorted once, and a text that equals an earlier one is cut whole.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (begin and end of each cut, in bytes)
    and ``kept`` (the remaining bytes, which may end inside a character). A null
    text counts as empty. Rows that share an id are not earlier than each other,
    and rows without one are left whole. Ids are whole numbers. Other columns are
    not read.
    """
    rows = docs.select(
        docs[id_column].cast("long").alias("doc_id"), F.coalesce(docs[text_column].cast("binary"), F.lit(b"")).alias("text")
    )
    whole_text = [F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")]
    texts = rows.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    texts = stored(texts.select("doc_id", F.octet_length("text").cast("long").alias("size"), *whole_text), "text-hashes")
    earliest = texts.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    copies = texts.join(earliest.filter("copies > 1"), ["h1", "h2"]).filter("doc_id > first_id")
    copies = stored(copies.select("doc_id", "h1").distinct(), "text-copies")
    size = texts.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    buckets = int(size // BUCKET_BYTES) + 1

    def offer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, done = [], 0
        for batch in batches:
            for portion in in_portions(batch["text"], 60_000):
                ids = batch["doc_id"].iloc[portion].to_numpy()
                part = batch["text"].iloc[portion].tolist()
                text, key, first, count = _split_long(_passages(part, length))
                runs.append((ids[text], key, first, count))
                done += sum(map(len, part))
                if done > SEARCH_BYTES:
                    yield _packed(runs, buckets)
                    runs, done = [], 0
        if runs:
            yield _packed(runs, buckets)

    distinct_texts = rows.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    distinct_texts = distinct_texts.withColumn("h1", whole_text[0])
    distinct_texts = distinct_texts.join(sent_if_small(copies), ["doc_id", "h1"], "left_anti").select("doc_id", "text")
    offers = distinct_texts.mapInPandas(offer, "bucket int, runs binary").repartition(buckets, "bucket").sortWithinPartitions("bucket")
    places = stored(offers.mapInPandas(_shared, "doc_id long, key long, first int, starts int"), "shared-passages")
    wide = stored(places.groupBy("key").count().filter(F.col("count") > wide_anchor).select("key", F.lit(True).alias("wide")), "wide-anchors")
    places = places.join(sent_if_small(wide), "key", "left").groupBy("doc_id")
    places = places.agg(F.collect_set(F.struct("key", "first", "starts", F.coalesce("wide", F.lit(False)).alias("wide"))).alias("at"))

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns: list[tuple] = []
            data: list[bytes] = []
            for doc, text, keys, firsts, counts, wide in batch.itertuples(index=False, name=None):
                if wide.any():
                    # Every string of a wide anchor is a passage of its own.
                    again = np.repeat(np.arange(len(keys)), np.where(wide, counts, 1))
                    firsts = firsts[again] + (np.arange(len(again)) - np.searchsorted(again, again))
                    keys, wide, counts = keys[again], wide[again], np.where(wide, 1, counts)[again]
                ends = firsts + counts + (length - 1)
                fits = ends <= len(text)  # a row with the same id may be longer
                columns.append((np.full(fits.sum(), doc), keys[fits], wide[fits], firsts[fits], counts[fits]))
                data += [text[b:e] for b, e in zip(columns[-1][3].tolist(), ends[fits].tolist())]
            if columns:
                names = ("doc_id", "key", "own_key", "first", "starts")
                yield pd.DataFrame({name: np.concatenate(x) for name, x in zip(names, zip(*columns))}).assign(data=data)

    found = distinct_texts.join(places, "doc_id").select("doc_id", "text", *_fields("at", "key", "first", "starts", "wide"))
    found = found.mapInPandas(cut_out, "doc_id long, key long, own_key boolean, first int, starts int, data binary")
    named = F.xxhash64("data")
    found = stored(
        found.withColumn("name", named).withColumn("key", F.when(F.col("own_key"), F.col("name")).otherwise(F.col("key"))),
        "passages",
    )
    distinct = found.groupBy("key", "name", "data").agg(F.min("doc_id").alias("owner"))

    def sort_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        size = 0

        def sort(rows: pd.DataFrame) -> pd.DataFrame:
            keys, owner = rows["key"].to_numpy(), rows["owner"].to_numpy()
            # An anchor with a single passage has nothing to compare: its strings are all in the same texts.
            alone = (np.diff(keys, prepend=keys[0] - 1) != 0) & (np.diff(keys, append=keys[-1] + 1) != 0)
            owners = [owner[k : k + 1] for k in range(len(rows))]
            several = np.flatnonzero(~alone)
            if len(several):
                found = earliest_owners(rows["data"].iloc[several].tolist(), owner[several], length)
                for k, x in zip(several.tolist(), found):
                    owners[k] = x[:1] if (x == x[0]).all() else x  # one number where all are equal
            return pd.DataFrame({"key": keys, "name": rows["name"], "owners": owners})

        for batch in batches:
            waiting.append(batch)
            size += int(batch["data"].str.len().sum())
            if size >= SHARD_BYTES:
                rows = pd.concat(waiting, ignore_index=True)
                # A shard ends where an anchor does; the last one's passages may go on in the next batch.
                ends = np.flatnonzero(np.diff(rows["key"].to_numpy())) + 1
                done = rows["data"].str.len().cumsum().to_numpy()
                begin = 0
                while len(ends) and begin < ends[-1]:
                    full = np.searchsorted(done[ends - 1], (done[begin - 1] if begin else 0) + SHARD_BYTES)
                    end = int(ends[min(full, len(ends) - 1)])
                    yield sort(rows.iloc[begin:end])
                    begin = end
                waiting = [rows.iloc[begin:]]
                size = int(waiting[0]["data"].str.len().sum())
        if size:
            yield sort(pd.concat(waiting, ignore_index=True))

    shards = distinct.repartition("key").sortWithinPartitions("key").select("key", "name", "data", "owner")
    owners = stored(shards.mapInPandas(sort_shards, "key long, name long, owners array<long>"), "passage-owners")
    repeats = found.select("doc_id", "key", "name", "first", "starts").join(owners, ["key", "name"])
    repeats = repeats.filter(F.exists("owners", lambda owner: owner < F.col("doc_id")))
    cuts = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("name", "first", "starts", "owners")).alias("at"))
    cuts = stored(cuts.select("doc_id", *_fields("at", "name", "first", "starts", "owners")), "string-cuts")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [_cut(*row, length) for row in batch.itertuples(index=False, name=None)]
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "spans", "kept"])

    copies = sent_if_small(copies.withColumn("copy", F.lit(True)))
    whole = rows.withColumn("h1", whole_text[0]).join(copies, ["doc_id", "h1"], "left").join(cuts, "doc_id", "left")
    whole = whole.select("doc_id", "text", F.coalesce("copy", F.lit(False)).alias("copy"), "name", "first", "starts", "owners")
    return whole.mapInPandas(cut, "doc_id long, n_bytes long, spans array<struct<begin:long,end:long>>, kept binary")


_RUN = np.dtype([("key", "<i8"), ("doc_id", "<i8"), ("first", "<i4"), ("starts", "u1"), ("known", "u1")])


def _several(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs sorted by anchor: whether an anchor begins here, and whether several ids have this one."""
    heads = np.diff(runs["key"], prepend=runs["key"][:1] - 1) != 0
    at = np.flatnonzero(heads)
    ids = np.ascontiguousarray(runs["doc_id"])
    several = np.minimum.reduceat(ids, at) != np.maximum.reduceat(ids, at)
    return heads, np.repeat(several, np.diff(np.append(at, len(runs))))


def _packed(parts: list[tuple], buckets: int) -> pd.DataFrame:
    """Runs by bucket of their anchor.

    Where several texts of this task have an anchor its runs are known to be
    shared. They go to some bucket under 0, and one of them to the anchor's bucket
    for the texts of other tasks, so that a common anchor doesn't fill its bucket.
    """
    runs = np.empty(sum(len(p[0]) for p in parts), dtype=_RUN)
    for column, name in enumerate(("doc_id", "key", "first", "starts")):
        runs[name] = np.concatenate([p[column] for p in parts])
    runs["known"] = 0
    runs = runs[np.argsort(runs["key"])]
    if not len(runs):
        return pd.DataFrame({"bucket": [], "runs": []})
    heads, several = _several(runs)
    sure, rest = runs[several], runs[~several | heads]
    rest["known"] = several[~several | heads]
    bucket = (rest["key"].view(np.uint64) >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket.astype(np.int32), kind="stable")
    bucket, rest = bucket[order].astype(np.int64), rest[order]
    at = np.flatnonzero(np.diff(bucket, prepend=-1)).tolist()
    out = [(int(bucket[b]), rest[b:e].tobytes()) for b, e in zip(at, [*at[1:], len(rest)])]
    if len(sure):
        out.append((-1 - int(sure["key"][0]) % buckets, sure.tobytes()))
    return pd.DataFrame(out, columns=["bucket", "runs"])


def _shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For ``mapInPandas`` over packed runs sorted by bucket: those whose anchor several ids have."""

    def passages(runs: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({name: runs[name] for name in ("doc_id", "key", "first", "starts")})

    def common(parts: list[bytes]) -> pd.DataFrame:
        runs = np.frombuffer(b"".join(parts), dtype=_RUN)
        runs = runs[np.argsort(runs["key"])]
        # A known run stands for several ids.
        heads, several = _several(runs)
        group = heads.cumsum() - 1
        several |= np.bincount(group, runs["known"])[group] > 0
        return passages(runs[several & (runs["known"] == 0)])

    waiting: list[bytes] = []
    current = None
    for batch in batches:
        for bucket, runs in batch.itertuples(index=False, name=None):
            if bucket < 0:
                yield passages(np.frombuffer(runs, dtype=_RUN))
                continue
            if bucket != current and waiting:
                yield common(waiting)
                waiting = []
            current = bucket
            waiting.append(runs)
    if waiting:
        yield common(waiting)


def _cut(doc, text: bytes, copy: bool, names, firsts, counts, owners, length: int) -> tuple:
    """The row of a text once the given passages' repeated strings are cut, or all of a copy."""
    from xxhash import xxh64_intdigest

    doc = None if pd.isna(doc) else int(doc)
    if copy:
        return doc, len(text), [{"begin": 0, "end": len(text)}], b""
    if names is None:
        return doc, len(text), [], text
    change = np.zeros(len(text) + 1, dtype=np.int64)
    for name, first, starts, owner in zip(names.tolist(), firsts.tolist(), counts.tolist(), owners):
        passage = text[first : first + starts + length - 1]
        if xxh64_intdigest(passage, 42) != name % (1 << 64):
            continue  # of another row with the same id
        if len(owner) == 1:
            change[first] += 1
            change[first + len(passage)] -= 1
        else:
            begins = first + np.flatnonzero(np.asarray(owner) < doc)
            np.add.at(change, begins, 1)
            np.add.at(change, begins + length, -1)
    gone = change.cumsum()[:-1] > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
    spans = list(zip(edges[::2], edges[1::2]))
    kept = b"".join(text[b:e] for b, e in zip([0, *edges[1::2]], [*edges[::2], len(text)]))
    return doc, len(text), [{"begin": b, "end": e} for b, e in spans], kept

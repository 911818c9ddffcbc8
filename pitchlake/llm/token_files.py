"""Token files: ids of texts in a canonical, length-limited Huffman code.

A folder holds two Parquet tables. ``codes`` has the length of each id's code,
which fixes the code itself. ``texts`` has one row per text in id order: its
bit stream and the bit offset of every block of ids, so that blocks are read
independently of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.tables import stored, write_table
from pitchlake.llm.tokens import TOKENIZED, id_type, tokenize_batches, tokenizer_spec

MAX_BITS = 18
BLOCK_IDS = 256


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code with no code over ``limit`` bits (package-merge).

    ``counts`` holds positive weights. The limit is raised where it can't hold so many codes.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.int64)
    limit = max(limit, int(np.ceil(np.log2(n))))
    order = np.argsort(counts, kind="stable")
    weights = np.asarray(counts, dtype=np.int64)[order]
    # Each level merges the single codes with pairs of the level below.
    levels, merged = [], weights
    single = np.ones(n, dtype=bool)
    levels.append(single)
    for _ in range(limit - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        place = np.argsort(both, kind="stable")
        merged = both[place]
        levels.append(place < n)
    # The cheapest 2n - 2 items are taken; a pair takes two items of the level below.
    lengths, taken = np.zeros(n, dtype=np.int64), 2 * n - 2
    for single in reversed(levels):
        codes = int(single[:taken].sum())
        lengths[:codes] += 1
        taken = 2 * (taken - codes)
    out = np.empty(n, dtype=np.int64)
    out[order] = lengths
    return out


class Code:
    """The canonical code of some ids: shorter codes first, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = np.asarray(ids)[order], np.asarray(lengths)[order]
        self.bits = int(lengths[-1]) if len(ids) else 1
        share = np.int64(1) << (self.bits - lengths)  # of the table of all bit patterns
        begins = share.cumsum() - share
        size = int(ids.max()) + 1 if len(ids) else 1
        self.code = np.zeros(size, dtype=np.uint64)
        self.length = np.zeros(size, dtype=np.int64)
        self.code[ids] = begins >> (self.bits - lengths)
        self.length[ids] = lengths
        self.id_at = np.zeros(1 << self.bits, dtype=np.uint32)
        self.length_at = np.zeros(1 << self.bits, dtype=np.int64)
        self.id_at[: share.sum()] = np.repeat(ids, share)
        self.length_at[: share.sum()] = np.repeat(lengths, share)

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
        """The bit stream of each text and the bit offsets of its blocks.

        ``ids`` holds all texts' ids one after another, ``counts`` how many each has (one at least).
        """
        lengths = self.length[ids]
        ends = lengths.cumsum()
        last = counts.cumsum()
        first = last - counts
        text_end = ends[last - 1]
        n_bytes = (np.diff(text_end, prepend=0) + 7) // 8
        text_byte = n_bytes.cumsum() - n_bytes
        shift = text_byte * 8 - (ends[first] - lengths[first])
        at = ends - lengths + np.repeat(shift, counts)
        word = at >> 5
        value = self.code[ids] << (64 - (at & 31) - lengths).astype(np.uint64)
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(int(word[-1]) + 2, dtype=np.uint64)
        out[word[heads]] += np.add.reduceat(value >> np.uint64(32), heads)
        out[word[heads] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), heads)
        stream = out.astype(">u4").tobytes()
        streams = [stream[b : b + n] for b, n in zip(text_byte.tolist(), n_bytes.tolist())]
        blocks = [at[b:e:BLOCK_IDS] - 8 * t for b, e, t in zip(first.tolist(), last.tolist(), text_byte.tolist())]
        return streams, blocks

    def decode(self, streams: list[bytes], blocks: list[np.ndarray], counts: np.ndarray) -> np.ndarray:
        """All ids of the texts, one text after another; every block advances one id a step."""
        sizes = np.array([len(x) for x in streams])
        data = np.frombuffer(b"".join(streams) + b"\0" * 4, dtype=np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        per_text = np.array([len(x) for x in blocks])
        at = np.concatenate(blocks) + np.repeat(8 * (sizes.cumsum() - sizes), per_text)
        number = np.arange(len(at)) - np.repeat(per_text.cumsum() - per_text, per_text)
        left = np.minimum(np.repeat(counts, per_text) - number * BLOCK_IDS, BLOCK_IDS)
        to = np.repeat(counts.cumsum() - counts, per_text) + number * BLOCK_IDS
        order = np.argsort(-left, kind="stable")
        at, to = at[order], to[order]
        active = len(left) - np.searchsorted(np.sort(left), np.arange(BLOCK_IDS), side="right")
        out = np.empty(int(counts.sum()), dtype="<u4")
        down = np.uint32(32 - self.bits)
        for step, n in enumerate(active.tolist()):
            if not n:
                break
            now = at[:n]
            found = (window[now >> 3] << (now & 7).astype(np.uint32)) >> down
            out[to[:n] + step] = self.id_at[found]
            now += self.length_at[found]
        return out


def _groups(counts: np.ndarray, ids: int = 1_000_000) -> list[slice]:
    """Slices of a batch with about so many ids each, to bound memory."""
    heads = np.flatnonzero(np.diff(counts.cumsum() // ids, prepend=-1)).tolist()
    return [slice(begin, end) for begin, end in zip(heads, [*heads[1:], len(counts)])]


def _read_code(spark: SparkSession, folder: str) -> Code:
    codes = spark.read.parquet(f"{folder}/codes").toPandas()  # a row per id of the vocabulary at most
    return Code(codes["id"].to_numpy(), codes["length"].to_numpy())


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every whole text and write token files to the new folder ``folder``.

    ``tokenizer`` is the path of a ``tokenizers`` file; ``end_id`` follows each
    text. Code lengths come from the counts of all ids of all texts. A null
    text counts as empty, null ids come first, repeated rows are kept, and an
    empty table gives empty files. Other columns are not read.
    """
    spark, spec = docs.sparkSession, tokenizer_spec(tokenizer)
    packed = np.dtype(id_type(spec))
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    tokens = stored(rows.mapInPandas(tokenize_batches(spec, end_id), f"doc_id {kind}, {TOKENIZED}"), "token-ids")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1, dtype=np.int64)
        for batch in batches:
            for rows in _groups(batch["n_tokens"].to_numpy()):
                more = np.bincount(np.frombuffer(b"".join(batch["ids"].iloc[rows]), dtype=packed), minlength=len(seen))
                more[: len(seen)] += seen
                seen = more
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"id": found, "n": seen[found]})

    counts = tokens.select("n_tokens", "ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = counts.orderBy("id").toPandas()  # a row per id of the vocabulary at most
    counts["length"] = code_lengths(counts["n"].to_numpy())
    write_table(spark.createDataFrame(counts, "id long, n long, length long").coalesce(1), f"{folder}/codes")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = Code(counts["id"].to_numpy(), counts["length"].to_numpy())
        for batch in batches:
            for rows in _groups(batch["n_tokens"].to_numpy()):
                part = batch.iloc[rows]
                ids = np.frombuffer(b"".join(part["ids"]), dtype=packed)
                streams, blocks = code.encode(ids, part["n_tokens"].to_numpy())
                yield part[["doc_id", "n_tokens", "part"]].assign(stream=streams, blocks=blocks)

    # Ordered before they are encoded: drawing the ranges reads the stored ids, and encodes nothing.
    order = ["doc_id", F.crc32("ids")]
    ordered = tokens.select("doc_id", "n_tokens", "ids").repartitionByRange(*order)
    ordered = ordered.withColumn("part", F.spark_partition_id()).sortWithinPartitions(*order)
    encoded = ordered.mapInPandas(encode, f"doc_id {kind}, n_tokens long, part int, stream binary, blocks array<long>")
    write_table(encoded, f"{folder}/texts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The texts of token files: ``part``, ``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    code = _read_code(spark, folder)
    ids, lengths = np.flatnonzero(code.length), code.length[code.length > 0]
    texts = spark.read.parquet(f"{folder}/texts")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Code(ids, lengths)
        for batch in batches:
            for rows in _groups(batch["n_tokens"].to_numpy()):
                part = batch.iloc[rows]
                counts = part["n_tokens"].to_numpy()
                found = own.decode(part["stream"].tolist(), part["blocks"].tolist(), counts).tobytes()
                ends = (4 * counts.cumsum()).tolist()
                packed = [found[x:y] for x, y in zip([0, *ends], ends)]
                yield part[["part", "doc_id", "n_tokens"]].assign(ids=packed)

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("part", "doc_id", "n_tokens", "stream", "blocks").mapInPandas(
        decode, f"part int, doc_id {kind}, n_tokens long, ids binary"
    )

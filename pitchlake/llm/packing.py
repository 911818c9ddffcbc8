"""Packing of token streams into sequences of one length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.tables import stored
from pitchlake.llm.tokens import TOKENIZED, id_type, tokenize_batches, tokenizer_spec


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = 2048,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Lay the ids of all texts end to end and cut the line every ``length`` ids.

    ``tokenizer`` is the path of a ``tokenizers`` file; ``end_id`` follows each
    text. Each task counts its own ids, one total per task then gives every
    text its place in the whole line, and the cuts follow from that place. Only
    the last sequence can be short.

    Returns one row per piece of a text: ``doc_id``, ``start`` (the text's ids
    before it), ``length``, ``doc_tokens`` (with the end id), ``sequence_id``,
    ``offset`` (its place there) and ``ids`` (little-endian unsigned 32-bit). A
    null or empty text is a piece with the end id alone, repeated rows are
    packed each, and an empty table gives no rows. Other columns are not read.
    """
    spec = tokenizer_spec(tokenizer)
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    tokens = stored(
        rows.mapInPandas(tokenize_batches(spec, end_id), f"doc_id {kind}, {TOKENIZED}"), "packing-tokens"
    )
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total")).toPandas()  # one row per task
    totals = totals.sort_values("part")
    before = dict(zip(totals["part"].tolist(), (totals["total"].cumsum() - totals["total"]).tolist()))
    packed = np.dtype(id_type(spec))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = []
            for doc, part, start, count, ids in batch.itertuples(index=False, name=None):
                place = before[part] + start
                wide = np.frombuffer(ids, dtype=packed).astype("<u4").tobytes()
                done = 0
                while done < count:
                    sequence, offset = divmod(place + done, length)
                    size = min(count - done, length - offset)
                    pieces.append((doc, done, size, count, sequence, offset, wide[4 * done : 4 * (done + size)]))
                    done += size
            yield pd.DataFrame(
                pieces, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            )

    return tokens.select("doc_id", "part", "start", "n_tokens", "ids").mapInPandas(
        cut, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


def build_sequences(pieces: DataFrame, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """The sequences that ``pack_documents`` describes: ``sequence_id``, ``n_tokens`` and ``ids``.

    A short sequence is filled up to ``length`` with ``pad_id``, unless its own
    length is a power of two. A group holds at most ``length`` ids.
    """
    ordered = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    whole = pieces.groupBy("sequence_id").agg(ordered.alias("pieces"), F.sum("length").alias("n_tokens"))
    joined = F.aggregate("pieces", F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    pad = F.lit(int(pad_id).to_bytes(4, "little").hex())
    missing = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(F.lit(length) - F.col("n_tokens")).cast("int")
    return whole.select("sequence_id", "n_tokens", F.concat(joined, F.unhex(F.repeat(pad, missing))).alias("ids"))

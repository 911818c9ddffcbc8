"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.tables import stored, with_running_totals

# Bytes counted for a row besides its text.
ROW_BYTES = 16
KEY = ["doc_id", "size", "text_crc32"]


def _sized(docs: DataFrame, id_column: str, text_column: str) -> list:
    text = F.coalesce(docs[text_column], F.lit(""))
    return [
        docs[id_column].alias("doc_id"),
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ]


def assign_shards(
    docs: DataFrame, shards: int = 40, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The shard of every row, and its place there.

    Rows are laid end to end in id order and the line is cut at equal byte
    targets, so a shard is a range of ids and its size differs from the
    others' by less than the longest row. Returns ``doc_id``, ``size`` (UTF-8
    bytes of the text plus 16), ``text_crc32``, ``shard`` and ``slot`` (0, 1, …
    in each shard).

    A row belongs where its middle byte lies. A null text counts as empty, null
    ids come first, and rows that repeat an id follow one another by size and
    checksum. A row longer than a shard's share leaves the shards that it
    covers empty. An empty table gives no rows. Other columns are not read.
    """
    sizes = docs.select(*_sized(docs, id_column, text_column))
    # Stored with the range each row fell into: a second run could draw other ranges.
    ranged = stored(
        sizes.repartitionByRange(*KEY).withColumn("part", F.spark_partition_id()).withColumn("one", F.lit(1)),
        "shard-sizes",
    )
    placed = with_running_totals(ranged, "part", [F.col(c) for c in KEY], {"size": "start", "one": "row"})
    placed = placed.select(
        *KEY, "row", F.expr(f"int(least({shards - 1}, ((2 * start + size) * {shards}) div (2 * all_start)))").alias("shard")
    )
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(F.broadcast(first), "shard").select(  # one row per shard
        *KEY, "shard", (F.col("row") - F.col("first_row")).alias("slot")
    )


def write_shards(
    docs: DataFrame, assigned: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Write whole rows to ``folder``, one directory per shard, in id order.

    ``assigned`` is the result of ``assign_shards`` for the same rows. Only the
    first key of each shard is taken to the driver. Rows that tie in id, size
    and checksum stay together, in the last shard that holds one of them.
    """
    firsts = assigned.groupBy("shard").agg(F.min(F.struct(*KEY)).alias("key")).orderBy("shard").collect()
    key = F.struct(*_sized(docs, id_column, text_column))
    kind = assigned.select(F.struct(*KEY).alias("key")).schema["key"].dataType
    shard = F.lit(firsts[0]["shard"] if firsts else 0)
    for row in firsts[1:]:
        literal = F.struct(*[F.lit(row["key"][c]).cast(kind[c].dataType).alias(c) for c in KEY])
        shard = F.when(key >= literal, F.lit(row["shard"])).otherwise(shard)
    name = "shard" if "shard" not in docs.columns else "output_shard"
    rows = docs.withColumn(name, shard).repartitionByRange(name, id_column).sortWithinPartitions(name, id_column)
    rows.write.partitionBy(name).option("compression", "zstd").parquet(folder)

"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)``: ``docs`` is what the stage before it
kept and ``folder`` holds the other tables. All but the last return the columns
of ``documents``. Every result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.decontamination import without_leaks
from pitchlake.llm.line_dedup import drop_repeated_lines
from pitchlake.llm.packing import pack_documents
from pitchlake.llm.quality_rules import kept_documents
from pitchlake.llm.queries import byte_tokenizer
from pitchlake.llm.simhash import first_of_each_group
from pitchlake.llm.tables import stored
from pitchlake.sources.files import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` set to the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that fail a rule, and documents that are poor or lose too much."""
    return _recounted(kept_documents(docs))


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that repeat an earlier one, and documents of which nothing is left."""
    left = drop_repeated_lines(docs).filter("n_removed = 0 or text rlike '\\\\S'")
    return _recounted(left.select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return first_of_each_group(docs, shingle=3, distance=3)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 ids."""
    return pack_documents(docs, byte_tokenizer())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

"""Ready-to-run corpus jobs over a folder of tables.

Each takes a session and the folder that holds ``documents``, ``labels`` and
``benchmark`` as ``<name>.parquet``, applies one operator to the whole table and
returns a short record of its result per row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.decontamination import find_leaks
from pitchlake.llm.licenses import find_licenses
from pitchlake.llm.line_dedup import drop_repeated_lines
from pitchlake.llm.minhash import similar_set_groups
from pitchlake.llm.packing import pack_documents
from pitchlake.llm.quality_model import held_out, score_quality, train_quality_model
from pitchlake.llm.quality_rules import clean_documents
from pitchlake.llm.sharding import assign_shards
from pitchlake.llm.simhash import near_duplicate_groups
from pitchlake.llm.suffix_dedup import drop_repeated_strings
from pitchlake.llm.tables import stored, with_running_totals
from pitchlake.llm.token_files import read_token_files, write_token_files
from pitchlake.plans.workspace import fresh_folder
from pitchlake.sources.files import read_table

BYTE_BPE = "byte_bpe_50k.json"
# A document with at least this score is taken as good.
GOOD_SCORE = 0.3


def byte_tokenizer() -> str:
    """Path of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's ids, read back from token files."""
    files = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), files, byte_tokenizer())
    read = read_token_files(spark, files)
    found = stored(read.select("part", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32")), "token-checks")
    placed = with_running_totals(found, "part", [F.col("doc_id"), F.col("ids_crc32")], {"n_tokens": "start"})
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32")


def repeated_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line, exactly or within one word."""
    return drop_repeated_lines(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document, with a model of the labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        F.when(F.col("score") >= GOOD_SCORE, 1).otherwise(0).alias("predicted"),
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices that documents hold."""
    return find_licenses(read_table(spark, folder, "documents"))


def repeated_strings_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one has."""
    cut = drop_repeated_strings(read_table(spark, folder, "documents"), length=50)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle=3, distance=3)


def similar_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by the similarity of its set of three-word shingles."""
    return similar_set_groups(read_table(spark, folder, "documents"), shingle=3, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, and where."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    judged = clean_documents(read_table(spark, folder, "documents"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_words",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), byte_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document when forty contiguous shards hold nearly equal bytes."""
    return assign_shards(read_table(spark, folder, "documents"), shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

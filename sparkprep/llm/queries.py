"""Ready-to-run jobs of the training-data operators over a folder of Parquet tables.

Each function takes ``(spark, folder)`` and covers all rows and whole texts of ``documents`` with
the operators' production parameters.  Digests stand for texts and token ids, so that results
stay small enough to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm import (
    encoding, exact_dedup, licenses, line_templates, manifest, near_dedup, packing, quality, repetition, sharding,
    token_counts, token_files,
)
from sparkprep.session import run_folder
from sparkprep.sources.tables import read_table

CONTEXT_TOKENS = 1024


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document mentions, by phrase and by notice template."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of documents with similar texts that each document belongs to."""
    return near_dedup.near_duplicate_classes(read_table(spark, folder, "documents"))


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training windows, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document when shards hold at most 64 MiB of text."""
    return sharding.assign_shards(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document passes the quality rules, with the measures behind the basic ones."""
    docs = read_table(spark, folder, "documents")
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality.judge_documents(docs, quality.order_rules(docs), measures=measures)
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", *measures, base_failed.alias("base_failed"), "kept")


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    encoded = encoding.encode_documents(read_table(spark, folder, "documents"))
    return encoding.decode_documents(encoded).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text after lines that recur across documents are dropped."""
    return line_templates.drop_recurring_lines(read_table(spark, folder, "documents"))


def equal_text_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with equal texts that each document belongs to, and whether it stays."""
    return exact_dedup.equal_text_groups(read_table(spark, folder, "documents"))


EQUAL_TEXT_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS plain
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY plain) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept,
       sha256(plain) AS text_sha256
FROM texts
WINDOW best AS (PARTITION BY plain ORDER BY points DESC, doc_id)
"""


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place and checksum, read back from compressed files of all token ids."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Each document's longest periodic run, with digests of all runs and of the text without their copies."""
    found = repetition.find_periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("less_start"), (-run["period"]).alias("less_period"))))
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.less_start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.less_period")).alias("period"),
        F.expr("1000 * longest.length div -longest.less_period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def manifest_audit(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Write the manifest of ``docs`` and check ``copy`` against it, with a digest of each document's proof."""
    path = run_folder(docs.sparkSession, "manifest")
    manifest.write_manifest(docs, path)
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return manifest.verify_documents(copy, path).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context of 1,024 tokens."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)

"""Grouping documents whose texts are equal apart from white space, with DataFrame functions only.

Texts are grouped by a 128-bit hash of what is left after white space is removed.  The
texts behind each hash are also compared byte by byte, so a collision never merges
two different texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.session import run_folder

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def without_space(text: Column) -> Column:
    return F.regexp_replace(text, WHITE_SPACE, "")


def equal_text_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of every document, and which one of each group stays.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the text
    without white space).  The longest original text stays, then the smallest id.  A null
    text counts as empty.  Of rows that share the kept id and its length, each has ``kept`` true: repeated ids
    cannot be told apart.

    Copies meet in partial aggregates and in a join that Spark can split, so a group
    may hold any share of all rows.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "exact-dedup")
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.length(text).alias("points"), without_space(text).alias("plain")
    ).withColumn("hash", F.unhex(F.md5("plain")))

    different = texts.groupBy("hash", "plain").agg(F.count(F.lit(1)).alias("n"))
    collisions = different.groupBy("hash").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    collisions.select("hash", F.lit(True).alias("collides")).write.parquet(f"{folder}/collisions")

    keyed = texts.join(spark.read.parquet(f"{folder}/collisions"), "hash", "left").select(
        "doc_id", "points", "hash", F.when(F.col("collides"), F.col("plain")).alias("same_hash_text"),
        F.sha2("plain", 256).alias("text_sha256"),
    )
    keyed.write.parquet(f"{folder}/keyed")
    keyed = spark.read.parquet(f"{folder}/keyed")

    best = F.min(F.struct((-F.col("points")).alias("less"), F.col("doc_id").alias("keep_id")))
    groups = keyed.groupBy("hash", "same_hash_text").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    groups.where("group_size > 1").select("hash", "same_hash_text", "best", "group_size").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups").withColumnRenamed("hash", "group_hash").withColumnRenamed("same_hash_text", "group_text")

    in_group = (F.col("hash") == F.col("group_hash")) & F.col("same_hash_text").eqNullSafe(F.col("group_text"))
    alone = F.col("group_size").isNull()
    stays = F.col("doc_id").eqNullSafe(F.col("best.keep_id")) & (F.col("points") == -F.col("best.less"))
    return keyed.join(groups, in_group, "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | stays).alias("kept"),
        "text_sha256",
    )

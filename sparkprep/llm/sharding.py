"""Splitting a corpus into shards of bounded size by extendible hashing.

A shard is the set of documents whose hash starts with certain bits.  Only a shard over
its byte limit is split on another bit, so shards differ in depth and a corpus that
grows keeps most of its shards.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.session import run_folder

SHARD_BYTES = 64 << 20
STEP_BITS = 10
SPARE_BITS = 3
HASH_BITS = 64


def first_bits(n: int) -> Column:
    """The first ``n`` bits of the column ``hash`` as a number."""
    return F.shiftrightunsigned("hash", HASH_BITS - n) if n else F.lit(0).cast("long")


def assign_shards(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    step_bits: int = STEP_BITS,
) -> DataFrame:
    """The shard of every document: ``doc_id``, ``doc_bytes``, ``shard``, ``depth``.

    ``shard`` is ``b`` and the bits that its documents' hashes start with; ``depth`` is their number.
    The UTF-8 texts of a shard add up to at most ``max_bytes``.  Only a document above
    that limit, or repeated rows with the same id and text that exceed it together, make a larger
    shard, which holds nothing else.  A null text has no bytes.

    A first pass counts sizes by up to ``step_bits`` bits and finds the depth of all shards within that reach.  Further passes read only
    the rows of buckets that are still too large.  Each looks as many bits further as these buckets need on average, and three more
    for uneven ones, so the directory holds at most 16 entries for each ``max_bytes`` of text.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "shards")
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs.select(
        F.col(id_col).alias("doc_id"),
        F.octet_length(text).cast("long").alias("doc_bytes"),
        F.xxhash64(F.col(id_col), text).alias("hash"),
    ).write.parquet(f"{folder}/hashed")
    hashed = spark.read.parquet(f"{folder}/hashed")

    directories, left, known = [], hashed, 0
    n_bytes, buckets = hashed.agg(F.coalesce(F.sum("doc_bytes"), F.lit(0))).first()[0], 1
    while known < HASH_BITS:
        needed = math.ceil(math.log2(max(n_bytes / buckets / max(max_bytes, 1), 1))) + SPARE_BITS
        reach = min(known + (needed if known else min(needed, step_bits)), HASH_BITS)
        cells = left.groupBy(first_bits(reach).alias("cell")).agg(
            F.sum("doc_bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")
        )
        path = f"{folder}/directory-{reach}"
        cells.select("cell", "bytes", _depth(known, reach, max_bytes).alias("depth")).write.parquet(path)
        directory = spark.read.parquet(path)
        directories.append((reach, directory.where("depth IS NOT NULL")))
        too_large = directory.where("depth IS NULL")
        n_bytes, buckets = too_large.agg(F.sum("bytes"), F.count(F.lit(1))).first()
        if not buckets:
            break
        left, known = left.withColumn("cell", first_bits(reach)).join(too_large.select("cell"), "cell", "left_semi").drop("cell"), reach

    placed = hashed
    for reach, directory in directories:
        entry = directory.select(F.col("cell").alias(f"cell_{reach}"), F.col("depth").alias(f"depth_{reach}"))
        placed = placed.join(entry, first_bits(reach) == F.col(f"cell_{reach}"), "left")
    depth = F.coalesce(*(f"depth_{reach}" for reach, _ in directories))
    bits = F.substring(F.lpad(F.bin("hash"), HASH_BITS, "0"), F.lit(1), depth)
    return placed.select("doc_id", "doc_bytes", F.concat(F.lit("b"), bits).alias("shard"), depth.alias("depth"))


def _depth(known: int, reach: int, max_bytes: int) -> Column:
    """The fewest bits, from ``known`` to ``reach``, whose bucket around a cell fits; null if none does.

    A bucket whose documents all share one hash cannot be split and counts as fitting.
    """
    def fits(n: int) -> Column:
        around = Window.partitionBy(F.shiftrightunsigned("cell", reach - n) if n else F.lit(0))
        size = F.sum("bytes").over(around)
        return (size <= max_bytes) | (F.min("low").over(around) == F.max("high").over(around))

    return reduce(lambda deeper, n: F.when(fits(n), F.lit(n)).otherwise(deeper), range(reach, known - 1, -1), F.lit(None).cast("int"))


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> None:
    """Write the rows of ``docs`` under the new folder ``path``, one folder and file for each shard.

    ``docs`` must have unique ids.  A task holds one shard at a time, which its byte limit bounds.
    """
    placed = docs.join(shards.select("doc_id", "shard"), "doc_id")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)

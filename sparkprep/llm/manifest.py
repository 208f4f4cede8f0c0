"""A Merkle manifest of a dataset: one digest for all documents, and a proof for each of them.

A document's digest is a leaf.  Within each group (language, say), every few neighbouring nodes become the children of a
parent, level by level, until one node is left; the groups' last nodes are joined in the same way.  Conditional aggregates
spread a parent's children into one column for each slot.  All slot columns together hash to the parent, and those other
than a child's own are its siblings.  A document with its siblings up to the root proves that it belongs to the
dataset, so a copy can be checked document by document, and one changed character changes the root.

Parents have few children each, and places within a group are counted in parts, so a group may hold any share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before: string, after: string>>"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(fields: Sequence[str]) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [F.col(name).cast("string") for name in fields]
    return sha256(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)))


def write_manifest(
    docs: DataFrame,
    path: str,
    *,
    fields: Sequence[str] = FIELDS,
    id_col: str = "doc_id",
    group_col: str = "lang",
    fanout: int = FANOUT,
) -> None:
    """Write the manifest of ``docs`` into the new folder ``path``.

    Leaves are ordered by id within their group, groups by name with null first.  Rows with the same id are
    ordered by their digests, so the order and partitions of ``docs`` do not matter.  Any field may be
    null.  An empty table has a manifest without leaves.
    """
    spark = docs.sparkSession
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    docs.select(F.col(id_col).alias("doc_id"), group.alias("tree"), leaf_digest(fields).alias("hash")).write.parquet(f"{path}/digests")
    _place(spark.read.parquet(f"{path}/digests"), ["tree", "doc_id", "hash"], f"{path}/leaves")
    tops = _build(spark, f"{path}/leaves", f"{path}/groups", fanout)
    tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash").write.parquet(f"{path}/subroots")
    _place(spark.read.parquet(f"{path}/subroots"), ["tree", "group"], f"{path}/top")
    _build(spark, f"{path}/top", f"{path}/all", fanout).write.parquet(f"{path}/root")


def root_digest(spark: SparkSession, path: str) -> str | None:
    """The digest of the whole dataset; null for an empty one."""
    root = spark.read.parquet(f"{path}/root").first()
    return root and root["hash"]


def verify_documents(docs: DataFrame, path: str, *, fields: Sequence[str] = FIELDS, id_col: str = "doc_id") -> DataFrame:
    """Check a copy of the dataset against the manifest in ``path``, one row per document of the manifest.

    Columns: ``doc_id``, ``leaf``, ``subroot`` (of its group), ``root``; ``proof`` (per level, the joined digests of the siblings
    ``before`` and ``after`` it); ``folded_root`` (from the copy's document and the proof); ``verified``.

    A document that the copy lacks has no ``folded_root`` and is not verified, nor is one without an id.  Documents that only
    the copy has are not reported.  Of rows in the copy that share an id, the one with the smallest digest counts.
    """
    spark = docs.sparkSession
    copy = docs.groupBy(F.col(id_col).alias("copy_id")).agg(F.min(leaf_digest(fields)).alias("copy_hash"))
    leaves = spark.read.parquet(f"{path}/leaves")
    leaves = leaves.join(copy, F.col("doc_id") == F.col("copy_id"), "left").drop("copy_id")

    root = spark.read.parquet(f"{path}/root")
    top = spark.read.parquet(f"{path}/top")
    top = _prove(top, _parents(top, f"{path}/all"), root.select("tree", F.col("hash").alias("subroot"), F.array().cast(STEPS).alias("proof")))
    proved = _prove(leaves, _parents(leaves, f"{path}/groups"), top.select(F.col("group").alias("tree"), F.col("hash").alias("subroot"), "proof"))

    folded = F.aggregate("proof", F.col("copy_hash"), lambda node, step: sha256(F.concat(step["before"], node, step["after"])))
    digest = F.lit(root_digest(spark, path)).cast("string")
    return proved.select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", digest.alias("root"), "proof",
        folded.alias("folded_root"), F.coalesce(folded == digest, F.lit(False)).alias("verified"),
    )


def _place(nodes: DataFrame, order: list[str], path: str) -> None:
    """Write the nodes with their ``place`` in their tree, from 0, and the tree's ``width``.

    Rows are sorted across tasks.  Each task's rows of a tree are numbered from where the tasks before it end.
    """
    spark = nodes.sparkSession
    nodes.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")
    ).write.parquet(f"{path}-sorted")
    rows = spark.read.parquet(f"{path}-sorted")
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("width"))
    placed = rows.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift"))
    placed.drop("part", "row", "shift").write.parquet(path)


def _build(spark: SparkSession, leaves: str, path: str, fanout: int) -> DataFrame:
    """Write each level's parents with their children's digests; return each tree's last node: ``tree``, ``hash``."""
    nodes, level = spark.read.parquet(leaves), 0
    tops = nodes.where("width = 1").select("tree", "hash")
    widest = nodes.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        slots = [F.max(F.when(F.col("place") % fanout == k, F.col("hash"))).alias(f"slot_{k}") for k in range(fanout)]
        parent = F.floor(F.col("place") / fanout).alias("place"), F.ceil(F.col("width") / fanout).alias("width")
        parents = nodes.where("width > 1").groupBy("tree", *parent).agg(*slots)
        parents = parents.withColumn("hash", sha256(F.concat_ws("", *(f"slot_{k}" for k in range(fanout)))))
        parents.write.parquet(f"{path}/level={level:02d}")
        nodes, level, widest = spark.read.parquet(f"{path}/level={level:02d}"), level + 1, -(-widest // fanout)
        tops = tops.unionByName(nodes.where("width = 1").select("tree", "hash"))
    return tops


def _parents(nodes: DataFrame, path: str) -> list[DataFrame]:
    """The parents above ``nodes``, one table per level."""
    levels, widest = [], nodes.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        levels.append(nodes.sparkSession.read.parquet(f"{path}/level={len(levels):02d}"))
        widest = levels[-1].agg(F.max("width")).first()[0]
    return levels


def _prove(nodes: DataFrame, parents: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``nodes`` with their ``proof`` and ``subroot``; ``tops`` has those of the last node of each ``tree``."""
    alone = nodes.where("width = 1").join(tops, "tree")
    if not parents:
        return alone
    slots = [name for name in parents[0].columns if name.startswith("slot_")]
    families = _prove(parents[0], parents[1:], tops).select(
        "tree", F.col("place").alias("parent"), F.struct(*slots).alias("children"), F.col("proof").alias("above"), "subroot"
    )
    own = F.col("place") % len(slots)
    joined = lambda chosen: F.concat_ws("", *(F.when(chosen(k), F.col("children")[slot]) for k, slot in enumerate(slots)))
    step = F.struct(joined(lambda k: own > k).alias("before"), joined(lambda k: own < k).alias("after"))
    found = nodes.where("width > 1").withColumn("parent", F.floor(F.col("place") / len(slots))).join(families, ["tree", "parent"])
    found = found.withColumn("proof", F.concat(F.array(step), "above")).drop("parent", "children", "above")
    return found.unionByName(alone)

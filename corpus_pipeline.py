"""From crawled documents to packed training windows, stage by stage.

Each stage takes what the one before kept, as a table of documents, and is written before the next
one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm import line_templates, near_dedup, packing, quality
from sparkprep.session import run_folder
from sparkprep.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass all quality rules; null and empty texts do not."""
    return quality.keep_good_documents(docs, quality.order_rules(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents, repeated rows included, without lines that recur across them."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    cleaned = line_templates.drop_recurring_lines(rows, more=["row"])
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of similar texts: that with the smallest id.

    Rows with the same id and different texts are told apart.  Of rows with the same id and text one stays.
    """
    key = F.struct("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text_md5"))
    classes = near_dedup.near_duplicate_classes(docs.select(key.alias("key"), "text"), id_col="key")
    path = run_folder(spark, "near-copies")
    classes.groupBy(F.col("doc_id").alias("key")).agg(
        F.first(F.col("doc_id") == F.col("class_id")).alias("stays"), F.count(F.lit(1)).alias("rows")
    ).where("NOT stays OR rows > 1").write.parquet(path)
    keys = spark.read.parquet(path)

    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    others = rows.join(keys.select("key"), "key", "left_anti")
    repeated = rows.join(keys.where("stays").select("key"), "key").dropDuplicates(["key"])
    return others.unionByName(repeated).select(*(F.col("row")[c].alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training windows: one row per piece of a document, with its token ids; an empty text is one end token."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_boilerplate),
    ("near dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs, written = read_table(spark, folder, "documents"), run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{written}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

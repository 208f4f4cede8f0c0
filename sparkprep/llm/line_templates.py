"""Dropping lines that recur across documents, by a log-template tree, with DataFrame functions only.

Lines are parsed as log messages are.  Words with a digit are variable fields.  A tree of fixed depth sorts lines by
their number of words and their leading words.  In each leaf, a word that few documents have in its place is a variable
field too, and lines with the same other words share a template.  So a leaf holds as many templates as its lines need.
A template that recurs in enough independent documents is boilerplate.

Copies of one document share their lines without being boilerplate.  So a line's documents are counted by
origin.  Where widespread lines make up over four fifths of a document's other text, the document is taken for a copy,
and its origin is the smallest hash of its widespread lines, which copies have in common.  Any other document's
origin is the smallest hash of the lines that are not widespread, which unrelated documents do not share.

A long passage does not recur by chance.  It is dropped as soon as two documents have it that share less than half of their words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.session import run_folder

MIN_DOCUMENTS = 10
LONG_WORDS = 50
SKETCH_WORDS = 64
LEADING_WORDS = 3
SAME_WORDS = 0.8
SPACE = r"\x20\x09-\x0D"


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    *,
    long_words: int = LONG_WORDS,
    leading_words: int = LEADING_WORDS,
    same_words: float = SAME_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    more: Sequence[str] = (),
) -> DataFrame:
    """Every document without its recurring lines: ``doc_id``, ``n_lines``, ``n_dropped``, ``text``.

    ``more`` names further columns to keep.

    A template recurs when it stands in documents of at least ``min_documents`` origins; at least ``same_words`` of its
    words must be the same in all its lines.  A line of ``long_words`` or more recurs when it stands, unchanged, in two documents
    that are no copies of each other.  Pages that differ in less than a fifth of their text count as copies, so their common lines stay.

    One row per input row.  Repeated rows and equal texts count once and are treated alike.  Lines without a
    word are never dropped and say nothing about a document's origin.
    A document that consists of recurring lines only keeps its text, as does one without
    any; null stays null and has no lines.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "line-templates")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
        F.unhex(F.md5(text_col)).alias("text_key"), F.struct(F.lit(0).alias("_"), *more).alias("more"),
    )
    lines = saved(_parse(texts, leading_words), "lines")

    widespread = saved(_spread(lines), "widespread")
    templates = saved(_templates(texts, widespread, min_documents, same_words, saved), "templates")

    templated = lines.join(templates, "line", "left").withColumn("template", F.coalesce("template", "line"))
    common = saved(_texts_of(templated, "template").where(F.col("texts") >= min_documents).select("template"), "common")
    recurring = saved(_recurring(templated, common, min_documents), "recurring")
    found = templated.select("text_key", "place", "template").join(recurring, "template").select("text_key", "place")

    held = lines.where(F.col("n_words") >= long_words).select("line", "text_key").distinct()
    held = held.join(widespread.where((F.col("n_words") >= long_words) & (F.col("texts") > 1)).select("line"), "line")
    passages = saved(_passages(texts, saved(held, "held"), saved), "passages")
    found = found.unionByName(lines.join(passages, "line").select("text_key", "place")).distinct()
    dropped = saved(found.groupBy("text_key").agg(F.collect_list("place").alias("places")), "dropped")

    # Columns of their own, so that a text is split and filtered once and not for every use.
    rest = F.filter("lines", lambda line, at: ~F.array_contains("places", at))
    return (
        texts.join(dropped.hint("merge"), "text_key", "left")
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("rest", F.when(F.col("places").isNotNull(), rest))
        .withColumn("cut", F.coalesce(F.exists("rest", has_word), F.lit(False)))
        .select(
            "doc_id",
            F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
            F.when(F.col("cut"), F.array_size("places")).otherwise(0).cast("long").alias("n_dropped"),
            F.when(F.col("cut"), F.array_join("rest", "\n")).otherwise(F.col("text")).alias("text"),
            *(F.col("more").getField(name).alias(name) for name in more),
        )
    )


def has_word(line: Column) -> Column:
    return line.rlike(f"[^{SPACE}]")


def _parse(texts: DataFrame, leading_words: int) -> DataFrame:
    """One row per line with a word: its place, length, leaf and hash."""
    lines = texts.select("text_key", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    blanks = F.octet_length("general") - F.octet_length(F.replace("general", F.lit(" "), F.lit("")))
    return (
        lines.where(has_word(F.col("line")))
        .withColumn("general", general_form(F.col("line")))
        .select(
            "text_key", "place", F.octet_length("general").alias("length"), (blanks + 1).alias("n_words"),
            F.xxhash64(blanks, F.substring_index("general", " ", leading_words)).alias("leaf"),
            F.unhex(F.md5("general")).alias("line"),
        )
    )


def general_form(line: Column) -> Column:
    """The line with single blanks between words, and words that have a digit as variable fields."""
    spaced = F.trim(F.regexp_replace(line, f"[{SPACE}]+", " "))
    masked = F.regexp_replace(spaced, "[^ 0-9]*[0-9][^ ]*", "<*>")
    special = F.when(masked.rlike("[^<*> ]"), masked).otherwise(spaced)  # rows of numbers are no template
    return F.when(line.contains("  ") | line.rlike(r"[\x09-\x0D0-9]"), special).otherwise(F.trim(line))


def _texts_of(lines: DataFrame, *by: str) -> DataFrame:
    """The number of different ``texts`` per group, counted in steps so that no line's rows meet in one task."""
    return lines.select(*by, "text_key").distinct().groupBy(*by).agg(F.count(F.lit(1)).alias("texts"))


def _spread(lines: DataFrame) -> DataFrame:
    """One row per distinct line: its ``leaf``, ``n_words``, number of different ``texts``, and a place ``at`` which it stands."""
    held = lines.groupBy("leaf", "line", "n_words", "text_key").agg(F.min("place").alias("place"))
    return held.groupBy("leaf", "line", "n_words").agg(F.count(F.lit(1)).alias("texts"), F.min(F.struct("text_key", "place")).alias("at"))


def _recurring(templated: DataFrame, common: DataFrame, min_documents: int) -> DataFrame:
    """The ``common`` templates that stand in documents of enough origins."""
    marked = templated.select("text_key", "template", "length").join(common.withColumn("common", F.lit(True)), "template", "left")
    length, mark = F.col("length").cast("long"), F.xxhash64("template")
    documents = marked.groupBy("text_key").agg(
        F.sum(length).alias("all"),
        F.sum(F.when(F.col("common"), length)).alias("shared"),
        F.min(F.when(F.col("common"), mark)).alias("shared_mark"),
        F.min(F.when(F.col("common").isNull(), mark)).alias("own_mark"),
    ).where("shared IS NOT NULL")
    held = templated.join(common, "template").groupBy("text_key", "template").agg(F.sum(length).alias("length"))
    copied = 5 * (F.col("shared") - F.col("length")) > 4 * (F.col("all") - F.col("length"))
    origin = F.when(copied, F.col("shared_mark")).otherwise(F.coalesce("own_mark", "shared_mark"))
    origins = held.join(documents, "text_key").select("template", origin.alias("origin")).distinct()
    return origins.groupBy("template").count().where(F.col("count") >= min_documents).select("template")


def _once(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Each of the texts named by ``keys`` once.

    The keys grow with the corpus, so they are never broadcast.
    """
    return texts.select("text_key", "text").join(keys.distinct().hint("merge"), "text_key").dropDuplicates(["text_key"])


def _templates(
    texts: DataFrame, widespread: DataFrame, min_documents: int, same_words: float, saved: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Lines with a variable field other than a number: ``line``, ``template``."""
    leaves = widespread.groupBy("leaf").agg(F.sum("texts").alias("texts"), F.count(F.lit(1)).alias("lines"))
    leaves = leaves.where((F.col("lines") > 1) & (F.col("texts") >= min_documents)).select("leaf")
    members = saved(widespread.join(leaves, "leaf").withColumn("text_key", F.col("at.text_key")), "members")
    said = F.split("text", "\n")[F.col("at.place")]
    words = _once(texts, members.select("text_key")).join(members, "text_key").select(
        "leaf", "line", "n_words", "texts", F.posexplode(F.split(general_form(said), " ")).alias("place", "word")
    )
    words = saved(words, "words")
    fixed = words.groupBy("leaf", "place", "word").agg(F.sum("texts").alias("n")).where(F.col("n") >= min_documents).drop("n")
    kept = words.join(fixed, ["leaf", "place", "word"]).groupBy("leaf", "line", "n_words").agg(
        F.array_sort(F.collect_list(F.struct("place", "word"))).alias("kept")
    )
    template = F.unhex(F.md5(F.concat_ws(" ", "leaf", F.to_json("kept"))))
    alike = (F.size("kept") < F.col("n_words")) & (F.size("kept") >= same_words * F.col("n_words"))
    return kept.where(alike).select("line", template.alias("template"))


def _passages(texts: DataFrame, held: DataFrame, saved: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The lines of ``held`` that stand in two texts with less than half of their words in common: ``line``.

    Texts are compared by their distinct words with the smallest hashes, each with the first text that has the line.
    """
    words = F.array_distinct(F.transform(F.split("text", f"[{SPACE}]+"), lambda word: F.xxhash64(word)))
    sketch = F.slice(F.array_sort(words), 1, SKETCH_WORDS)
    sketches = saved(_once(texts, held.select("text_key")).select("text_key", sketch.alias("sketch")), "sketches")
    held = saved(held.join(sketches, "text_key"), "sketched")
    first = held.groupBy("line").agg(F.min_by("sketch", "text_key").alias("first"))
    both = F.slice(F.array_sort(F.array_union("sketch", "first")), 1, SKETCH_WORDS)
    shared = F.size(F.array_intersect(F.array_intersect("sketch", "first"), both))
    return held.join(first, "line").where(2 * shared < F.size(both)).select("line").distinct()

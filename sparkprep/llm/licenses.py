"""License notices in documents, by an exact set-similarity join with DataFrame functions only.

A block matches a template when a stretch of it, hardly longer than the template, contains a large enough share of the
template's distinct words.  The templates' words are ordered from the rarest in the corpus to the most frequent one.  A block that reaches
the threshold must contain one of a template's first words in that order, so only such blocks are joined.
Two bounds drop most of them before the exact count: a block needs enough words of the templates, and
enough of them must follow the first shared word.

The words around each place of such a first word are a block, as many on either side as the longest template can
reach.  Line breaks don't matter, so notices that wrap are found, and words scattered over a long line don't match.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.session import run_folder

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONTAINMENT = 0.9
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc", "Licensed under CC BY 4.0"),
    ("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "You can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)


def lower_ascii(text: Column) -> Column:
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(text, letters.upper(), letters)


def words_of(text: Column) -> Column:
    """The words of a lower-case text: digits, a to z, and everything beyond ASCII."""
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def find_licenses(
    docs: DataFrame,
    containment: float = CONTAINMENT,
    *,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """License labels of every document, one row per input row.

    Columns: ``doc_id``, ``n_words``; ``n_base``, ``first_word``, ``last_word`` (number, smallest and largest
    word position of the places where a phrase starts, null without any); ``base_labels`` (of the
    phrases), ``labels`` (of phrases and templates), both sorted and joined by commas; ``score``
    (the largest share of a matching template's words in one stretch, else 0).  A stretch has the template's length over
    ``containment``, rounded up.  A null text counts as empty; repeated rows each give their own result.
    The templates must be few: they are broadcast.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "licenses")
    rows = docs.select(F.col(id_col).alias("doc_id"), lower_ascii(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    rows = rows.withColumn("words", words_of(F.col("text")))

    templates = list(templates)
    split = [(label, [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]) for label, text in templates]
    vocabulary = sorted(set().union(*(words for _, words in split)))
    order = _rarest_first(rows, vocabulary)
    heads, least = _heads(split, order, containment)
    head_words = _strings({h[0] for h in heads})

    reach = max((_stretch(words, containment) for _, words in split), default=1) - 1
    around = lambda at: F.slice("words", F.greatest(at - reach, F.lit(0)) + 1, F.least(at, F.lit(reach)) + reach + 1)
    block = lambda words: F.struct(F.array_intersect(_strings(order), words).alias("ranked"), words.alias("words"))
    near_head = lambda word, at: F.when(F.array_contains(head_words, word), block(around(at)))
    blocks = F.filter(F.array_compact(F.transform("words", near_head)), lambda block: F.size(block["ranked"]) >= least)
    places = _phrase_starts(phrases)
    found = [F.when(F.exists("places", partial(_starts, phrase.split())), F.lit(label)) for phrase, label in phrases.items()]
    rows.withColumn("places", places).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_compact(F.array(*found)).alias("base"),
        F.when(F.arrays_overlap("words", head_words), F.array_distinct(blocks)).alias("blocks"),
    ).write.parquet(f"{folder}/scanned")
    scanned = spark.read.parquet(f"{folder}/scanned")

    matches = _matches(scanned, heads, containment).groupBy("row").agg(
        F.collect_set("label").alias("matched"), F.max("share").alias("score")
    )
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    none = F.array().cast("array<string>")
    return scanned.join(matches, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", F.coalesce("matched", none))).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _strings(values: Iterable[str]) -> Column:
    return F.array(*(F.lit(v) for v in values)).cast("array<string>")


def _rarest_first(rows: DataFrame, vocabulary: list[str]) -> list[str]:
    """The templates' words by the number of documents that contain them."""
    used = rows.select(F.explode(F.array_intersect(_strings(vocabulary), F.col("words"))).alias("word"))
    counts = {r["word"]: r["count"] for r in used.groupBy("word").count().collect()}  # one row per template word
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _stretch(template: list[str], containment: float) -> int:
    """The most words among which a template's words may stand."""
    return math.ceil(len(template) / containment - 1e-9)


def _heads(split: list[tuple[str, list[str]]], order: list[str], containment: float) -> tuple[list[tuple], int]:
    """Per template and head word: word, label, all words, place, needed words, stretch; and the fewest needed words."""
    heads, least = [], len(order)
    for label, words in split:
        ranked = [w for w in order if w in words]
        needed = max(1, math.ceil(containment * len(ranked) - 1e-9))
        least = min(least, needed)
        stretch = _stretch(words, containment)
        heads += [(w, label, ranked, at, needed, stretch) for at, w in enumerate(ranked[: len(ranked) - needed + 1])]
    return heads, least


def _matches(scanned: DataFrame, heads: list[tuple], containment: float) -> DataFrame:
    """Every block's templates: ``row``, ``label``, ``share``."""
    table = scanned.sparkSession.createDataFrame(
        heads, "word string, label string, template array<string>, template_at int, needed int, stretch int"
    )
    blocks = scanned.select("row", F.explode("blocks").alias("block")).select("row", "block.words", "block.ranked")
    words = blocks.select("row", "words", "ranked", F.posexplode("ranked").alias("block_at", "word"))
    rest = F.least(F.size("template") - F.col("template_at"), F.size("ranked") - F.col("block_at"))
    candidates = words.join(F.broadcast(table), "word").where((F.size("ranked") >= F.col("needed")) & (rest >= F.col("needed")))
    candidates = candidates.where(F.size(F.array_intersect("template", "ranked")) >= F.col("needed"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - F.col("stretch") + 1, F.lit(1)))
    shared = lambda start: F.size(F.array_intersect("template", F.slice("words", start, F.col("stretch"))))
    most = candidates.withColumn("shared", F.array_max(F.transform(starts, shared)))
    return most.where("shared >= needed").select("row", "label", (F.col("shared") / F.size("template")).alias("share"))


def _starts(phrase: list[str], at: Column) -> Column:
    """Whether the phrase's words stand in ``words`` from position ``at`` on."""
    same = F.lit(True)
    for k, word in enumerate(phrase):
        same = same & F.coalesce(F.get("words", at + k) == word, F.lit(False))
    return same


def _phrase_starts(phrases: Iterable[str]) -> Column:
    """Positions in ``words`` where a phrase starts; texts without any phrase are not searched."""
    split = [p.split() for p in phrases]
    any_phrase = "|".join(BETWEEN_WORDS.join(map(re.escape, words)) for words in split)
    positions = F.sequence(F.lit(0), F.size("words") - 1)

    def starts(at: Column) -> Column:
        one = F.lit(False)
        for words in split:
            one = one | _starts(words, at)
        return one

    return F.when(F.col("text").rlike(any_phrase), F.filter(positions, starts)).otherwise(F.array().cast("array<int>"))

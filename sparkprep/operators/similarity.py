"""Misspelling candidates: pair each text with a more frequent, similar spelling.

Comparing every distinct text with every other is quadratic.  Instead each
text emits its deletion neighbourhood: every string obtained by deleting up to
``k`` characters of its normalized form.  Two strings within Levenshtein
distance ``k`` always share such a string, so an equi-join on the
neighbourhood finds every candidate pair; Spark's ``levenshtein`` then keeps
the pairs truly within ``k``.  The join is hash-partitioned on the deleted
forms, and only texts that share one ever meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _deletions(s: Column) -> Column:
    """All strings made by deleting exactly one character of ``s`` (code points)."""
    return F.transform(
        F.sequence(F.lit(1), F.length(s)),
        lambda i: F.concat(F.substr(s, F.lit(1), i - 1), F.substr(s, i + 1)),
    )


def with_deletion_keys(df: DataFrame, column: str, k: int, out: str = "key") -> DataFrame:
    """One row per input row and string made by deleting up to ``k`` characters of ``column``.

    Each level explodes the previous one, so the expression stays small
    however large ``k`` is; repeated keys of the same row are dropped.
    """
    keyed = df.withColumn(out, F.col(column))
    for _ in range(k):
        current = F.col(out)
        # sequence(1, 0) counts down, so the empty string gets no deletions explicitly.
        deletions = F.when(F.length(current) > 0, _deletions(current)).otherwise(F.array().cast("array<string>"))
        keyed = keyed.withColumn(out, F.explode(F.array_union(F.array(current), deletions)))
    return keyed.dropDuplicates([*df.columns, out])


def misspelling_candidates(
    df: DataFrame,
    column: str,
    *,
    max_distance: int = 2,
) -> DataFrame:
    """Pairs ``(candidate, suggestion)`` of distinct texts of ``column`` that look alike.

    Texts are compared lower-cased and stripped of surrounding white space;
    ``distance`` is the Levenshtein distance of those forms in code points.
    A pair is kept when the distance is at most ``max_distance`` and the
    suggestion occurs in strictly more rows than the candidate.  Returns
    ``candidate, suggestion, distance, candidate_rows, suggestion_rows``.
    """
    texts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("text"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("norm", F.lower(F.regexp_replace(F.col("text"), r"\A\s+|\s+\z", "")))
    )
    keyed = with_deletion_keys(texts, "norm", max_distance)
    a = keyed.select(
        F.col("key"), F.col("text").alias("candidate"), F.col("rows").alias("candidate_rows"), F.col("norm").alias("cn")
    )
    b = keyed.select(
        F.col("key"), F.col("text").alias("suggestion"), F.col("rows").alias("suggestion_rows"), F.col("norm").alias("sn")
    )
    pairs = (
        a.join(b, "key")
        .where(F.col("suggestion_rows") > F.col("candidate_rows"))
        .select("candidate", "suggestion", "candidate_rows", "suggestion_rows", "cn", "sn")
        .distinct()
    )
    return (
        pairs.withColumn("distance", F.levenshtein(F.col("cn"), F.col("sn")))
        .where(F.col("distance") <= max_distance)
        .select("candidate", "suggestion", F.col("distance").cast("int"), "candidate_rows", "suggestion_rows")
    )


def proposed_fixes(candidates: DataFrame, column_name: str) -> DataFrame:
    """One proposed correction per misspelling candidate, in the shape of a fix list.

    Each candidate maps to its most frequent suggestion (ties: smaller
    distance, then the smaller text).  Returns ``(column_name, wrong_value,
    right_value, distance, wrong_rows, right_rows)``.  Chains are not
    followed: a suggestion that is itself a candidate gets its own row.  The
    rows are proposals for analysts to approve before they join the fix list.
    """
    best = Window.partitionBy("candidate").orderBy(
        F.col("suggestion_rows").desc(), F.col("distance").asc(), F.col("suggestion").asc()
    )
    ranked = candidates.withColumn("__pick", F.row_number().over(best)).where(F.col("__pick") == 1)
    return ranked.select(
        F.lit(column_name).alias("column_name"),
        F.col("candidate").alias("wrong_value"),
        F.col("suggestion").alias("right_value"),
        "distance",
        F.col("candidate_rows").alias("wrong_rows"),
        F.col("suggestion_rows").alias("right_rows"),
    )

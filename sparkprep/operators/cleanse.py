"""Cleansing operators: correct listed values, report bad rows, fill gaps, flag outliers.

Corrections come from a table of ``(column_name, wrong_value, right_value)``
rows, matched on the whole text, case- and space-sensitively.  The list is
joined, not collected: it is hinted for broadcast after its size is checked,
so a short list keeps the plan free of shuffles and a long one still works.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.parsing import matches
from sparkprep.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small


def fixes_for(fixes: DataFrame, column: str) -> DataFrame:
    """The ``(wrong_value, right_value)`` pairs listed for ``column``, one per wrong value."""
    return (
        fixes.where(F.col("column_name") == F.lit(column))
        .select("wrong_value", "right_value")
        .dropDuplicates(["wrong_value"])
    )


def correct_values(
    df: DataFrame,
    column: str,
    fixes: DataFrame,
    *,
    flag: str | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Replace values of ``column`` listed as ``wrong_value`` in ``fixes`` by their ``right_value``.

    ``fixes`` has columns ``wrong_value`` and ``right_value`` (see
    ``fixes_for``).  Unlisted values and NULL stay as they are; the row count
    and column order never change.  With ``flag`` a boolean column of that
    name records whether the row held a listed wrong value.
    """
    tag = "__sparkprep_fix"
    pairs = fixes.select(F.col("wrong_value").alias(f"{tag}_wrong"), F.col("right_value").alias(f"{tag}_right"))
    pairs = broadcast_if_small(pairs, broadcast_rows)
    joined = df.join(pairs, df[column] == pairs[f"{tag}_wrong"], "left")
    listed = F.col(f"{tag}_wrong").isNotNull()
    out = joined.withColumn(column, F.when(listed, F.col(f"{tag}_right")).otherwise(F.col(column)))
    if flag:
        out = out.withColumn(flag, listed)
    return out.select(*df.columns, *([flag] if flag else []))


def invalid_rows(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Distinct rows whose ``column`` is NULL or does not match ``pattern``.

    Rows equal in every column (NULL equal to NULL, NaN equal to NaN) appear
    once, as ``df.subtract(df.where(rlike))`` would give, but in one pass.
    """
    return df.where(~matches(F.col(column), pattern)).distinct()


def fill_missing(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULL in each named column by its value; empty text is not NULL."""
    return df.fillna(values)


def outlier_keys(df: DataFrame, value: str, key: str, threshold: float) -> DataFrame:
    """Distinct ``key`` values of rows whose ``value`` is a number above ``threshold``.

    NULL and NaN never qualify (Spark orders NaN above every number).  The rows
    themselves are left unchanged.
    """
    v = F.col(value)
    return df.where(v.isNotNull() & ~F.isnan(v.cast("double")) & (v > F.lit(threshold))).select(key).distinct()


def count_violations(
    df: DataFrame,
    rules: list[tuple[tuple[str, ...], Column]],
    label_names: tuple[str, ...] = ("rule",),
) -> DataFrame:
    """One row per rule with the number of rows for which its condition is true.

    ``rules`` pairs a tuple of labels (named by ``label_names``) with a
    boolean condition; a NULL condition counts as no violation.  All rules are
    counted in a single aggregation pass over ``df``, and a rule that nothing
    violates counts 0.
    """
    names = [f"__sparkprep_rule_{i}" for i in range(len(rules))]
    agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(n) for n, (_, cond) in zip(names, rules)])
    rows = [
        F.struct(*[F.lit(v).alias(k) for k, v in zip(label_names, labels)], F.col(n).alias("violations"))
        for n, (labels, _) in zip(names, rules)
    ]
    return agg.select(F.inline(F.array(*rows)))


def suggested_fixes(
    df: DataFrame,
    column: str,
    known: DataFrame,
    pattern: str,
    *,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Likely corrections for values of ``column`` that break ``pattern``, confirmed by ``known`` values.

    Each distinct malformed value gets candidate corrections by simple rules:
    ``trimmed`` (surrounding white space removed), ``lower_cased``, and
    ``cut_padding`` (a value two characters too long ending in ``00`` cut to
    its first characters).  A candidate is kept when it matches ``pattern``
    and occurs in ``known[column]`` (for example the shop's own table).
    Returns ``(wrong_value, right_value, rule, rows)`` where ``rows`` counts
    the rows of ``df`` holding the wrong value.  The malformed values are few;
    they are broadcast (after a size check) against the known values, so the
    large table is scanned once and never shuffled.
    """
    v = F.col(column)
    bad = df.where(v.isNotNull() & ~matches(v, pattern)).groupBy(v.alias("wrong_value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    w = F.col("wrong_value")
    rules = F.array(
        F.struct(F.lit("trimmed").alias("rule"), F.regexp_replace(w, r"\A\s+|\s+\z", "").alias("right_value")),
        F.struct(F.lit("lower_cased").alias("rule"), F.lower(w).alias("right_value")),
        F.struct(
            F.lit("cut_padding").alias("rule"),
            F.when(w.endswith("00"), F.substr(w, F.lit(1), F.length(w) - 2)).alias("right_value"),
        ),
    )
    candidates = bad.select("wrong_value", "rows", F.inline(rules)).where(matches(F.col("right_value"), pattern))
    candidates = broadcast_if_small(candidates, broadcast_rows)
    seen = known.select(v.alias("__known")).where(F.col("__known").isNotNull())
    hits = seen.join(candidates, seen["__known"] == candidates["right_value"], "inner")
    return hits.select("wrong_value", "right_value", "rule", "rows").distinct()


def is_number(c: Column) -> Column:
    """True for a present, non-NaN number."""
    return c.isNotNull() & ~F.isnan(c.cast("double"))


__all__ = [
    "correct_values",
    "count_violations",
    "fill_missing",
    "fixes_for",
    "invalid_rows",
    "is_number",
    "outlier_keys",
    "suggested_fixes",
]

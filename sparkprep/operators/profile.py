"""Column profiles: shape, counts, moments, quartiles and text ranges.

Each profile is one aggregation pass over the table that produces a single
row, reshaped into one row per column with ``inline``.  The schema (names,
positions, types) is taken from the DataFrame and carried as literals, so an
empty table still lists every column with zero counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from sparkprep.operators.quantiles import exact_quantiles


def _per_column(agg: DataFrame, rows: list[Column]) -> DataFrame:
    return agg.select(F.inline(F.array(*rows)))


def _not_nan(c: str, numeric: bool) -> Column:
    x = F.col(c)
    return x.isNotNull() & ~F.isnan(x.cast("double")) if numeric else x.isNotNull()


def shape(df: DataFrame) -> DataFrame:
    """``(column_name, position, data_type, row_count, column_count)``, one row per column."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("row_count"))
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("row_count").alias("row_count"),
            F.lit(len(fields)).alias("column_count"),
        )
        for i, f in enumerate(fields)
    ]
    return _per_column(agg, rows)


def non_null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, non_null)``: present values per column; NaN and empty text count."""
    agg = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("non_null")) for i, c in enumerate(df.columns)]
    return _per_column(agg, rows)


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, nulls)``: missing values per column, 0 on an empty table."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("nulls")) for i, c in enumerate(df.columns)]
    return _per_column(agg, rows)


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """``distinct_<column>s``-style single count of distinct values, NULL counting as one."""
    return df.select(column).distinct().agg(F.count(F.lit(1)).alias("distinct_values"))


def column_profile(df: DataFrame) -> DataFrame:
    """Type and counts of present, missing and distinct values of every column.

    ``distinct_values`` compares values exactly and counts NULL (and NaN) as
    one value each when present.  All counts come from one aggregation; the
    distinct counts are planned by Spark as one expand-and-aggregate stage
    rather than one pass per column.
    """
    fields = df.schema.fields
    exprs = [F.count(F.lit(1)).alias("row_count")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        exprs += [
            F.count(c).alias(f"nn{i}"),
            (F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))).alias(f"d{i}"),
        ]
    agg = df.agg(*exprs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("row_count").alias("row_count"),
            F.col(f"nn{i}").alias("non_null"),
            (F.col("row_count") - F.col(f"nn{i}")).alias("nulls"),
            F.coalesce(F.col(f"d{i}"), F.lit(0)).cast("bigint").alias("distinct_values"),
        )
        for i, f in enumerate(fields)
    ]
    return _per_column(agg, rows)


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column_name, count, mean, stddev, min, max)`` for numeric columns.

    Only non-NULL, non-NaN values count; ``stddev`` is the sample standard
    deviation (NULL below two values); extremes are doubles.
    """
    columns = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    exprs = []
    for i, c in enumerate(columns):
        v = F.when(_not_nan(c, True), F.col(c).cast("double"))
        exprs += [
            F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
        ]
    agg = df.agg(*exprs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return _per_column(agg, rows)


def summary(df: DataFrame, quantiles: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """One typed row per column: count, moments, discrete quartiles, text extremes.

    ``count`` is the number of non-NULL values (NaN included).  Numeric
    columns get ``mean``, ``stddev``, ``min``, ``p25``, ``p50``, ``p75`` and
    ``max`` over non-NaN values, where ``pq`` is the smallest value with at
    least ``q`` of the values at or below it.  Text columns get
    ``min_text``/``max_text`` in code-point order.  Quartiles are exact and
    computed without gathering the values in one task, for all numeric
    columns at once (the columns are stacked into one long table).
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, NumericType)]
    texts = [f.name for f in fields if isinstance(f.dataType, StringType)]
    exprs = []
    for i, f in enumerate(fields):
        c = f.name
        exprs.append(F.count(F.col(c)).alias(f"cnt{i}"))
        if c in numeric:
            v = F.when(_not_nan(c, True), F.col(c).cast("double"))
            exprs += [
                F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
            ]
        if c in texts:
            exprs += [F.min(F.col(c)).alias(f"tlo{i}"), F.max(F.col(c)).alias(f"thi{i}")]
    agg = df.agg(*exprs)
    null_double = F.lit(None).cast("double")
    null_text = F.lit(None).cast("string")
    rows = []
    for i, f in enumerate(fields):
        c = f.name
        is_num, is_text = c in numeric, c in texts
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"cnt{i}").alias("count"),
                (F.col(f"m{i}") if is_num else null_double).alias("mean"),
                (F.col(f"s{i}") if is_num else null_double).alias("stddev"),
                (F.col(f"lo{i}") if is_num else null_double).alias("min"),
                (F.col(f"hi{i}") if is_num else null_double).alias("max"),
                (F.col(f"tlo{i}") if is_text else null_text).alias("min_text"),
                (F.col(f"thi{i}") if is_text else null_text).alias("max_text"),
            )
        )
    per_column = _per_column(agg, rows)
    names = [f"p{round(q * 100)}" for q in quantiles]
    if not numeric:
        return per_column.select(
            "column_name", "count", "mean", "stddev", "min", *[null_double.alias(n) for n in names],
            "max", "min_text", "max_text",
        )
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in numeric]))
    ).where(F.col("v").isNotNull() & ~F.isnan(F.col("v")))
    q = exact_quantiles(stacked, "v", list(quantiles), names, by="column_name", method="lower").drop("__n")
    return per_column.join(F.broadcast(q), "column_name", "left").select(
        "column_name", "count", "mean", "stddev", "min", *names, "max", "min_text", "max_text"
    )


def pattern_counts(df: DataFrame, column: str, patterns: dict[str, str]) -> DataFrame:
    """``total_rows`` plus, per named pattern, the rows whose ``column`` matches it."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.coalesce(F.col(column).rlike(p), F.lit(False))).alias(name) for name, p in patterns.items()],
    )

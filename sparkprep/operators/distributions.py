"""The numbers behind box plots, histograms and scatter plots, computed in Spark.

Charts are drawn elsewhere from these small results; no input table is
collected.  Every statistic first drops NULL, NaN and infinite values: in
Spark ``NaN > 80`` is true and NaN sorts above every number.  Bin edges and
fences are computed once from aggregated scalars and applied as literals in
one more distributed pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from sparkprep.functions.parsing import finite
from sparkprep.operators.quantiles import exact_quantiles

# Relative rank error of approximate quantiles is 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def finite_values(df: DataFrame, column: str, alias: str = "v") -> DataFrame:
    """The finite, non-NULL values of ``column`` as doubles, repeated rows included."""
    return df.where(finite(F.col(column))).select(F.col(column).cast("double").alias(alias))


def approx_quantiles(df: DataFrame, column: str, qs: list[float], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row of approximate quantiles of the finite values, from one bounded-memory pass.

    Each returned value is within ``1 / accuracy`` of its quantile in rank.
    Columns are named ``p<100*q>``; all are NULL when there are no values.
    """
    v = finite_values(df, column)
    arr = F.percentile_approx(F.col("v"), qs, accuracy)
    row = v.agg(arr.alias("qs"))
    return row.select(*[F.col("qs")[i].alias(f"p{round(q * 100)}") for i, q in enumerate(qs)])


def box_stats(df: DataFrame, column: str, *, whis: float = 1.5, exact: bool = True) -> DataFrame:
    """Box-plot numbers: quartiles, fences at ``whis * IQR``, whiskers and outlier count.

    ``exact=True`` interpolates the quartiles linearly between neighbouring
    values (position ``q * (n - 1)``) without gathering the values in one
    task (see ``exact_quantiles``); ``exact=False`` uses approximate quartiles
    from a single bounded-memory pass.  The three quartiles come back to the
    driver and the fences are applied as literals in one more aggregation,
    which also counts the values.  Whiskers are the extreme values inside the
    fences (inclusive); outliers are counted outside them.  One row; all but
    ``n`` NULL when there are no values.
    """
    values = finite_values(df, column)
    names = ["q1", "median", "q3"]
    if exact:
        row = exact_quantiles(values, "v", [0.25, 0.5, 0.75], names).first()
        quartiles = None if row is None else [row[n] for n in names]
    else:
        qs = F.percentile_approx(F.col("v"), [0.25, 0.5, 0.75], APPROX_ACCURACY)
        quartiles = values.agg(qs.alias("qs")).first()["qs"]
    if not quartiles:
        nulls = [F.lit(None).cast("double").alias(c) for c in
                 (*names, "iqr", "lower_fence", "upper_fence", "lower_whisker", "upper_whisker")]
        return values.agg(F.count(F.lit(1)).alias("n")).select("n", *nulls, F.lit(None).cast("bigint").alias("outliers"))
    q1, med, q3 = quartiles
    iqr = q3 - q1
    lo, hi = q1 - whis * iqr, q3 + whis * iqr
    inside = (F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi))
    return values.agg(
        F.count(F.lit(1)).alias("n"),
        F.lit(q1).alias("q1"),
        F.lit(med).alias("median"),
        F.lit(q3).alias("q3"),
        F.lit(iqr).alias("iqr"),
        F.lit(lo).alias("lower_fence"),
        F.lit(hi).alias("upper_fence"),
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )


def _edges(values: DataFrame) -> tuple[int, float | None, float | None]:
    row = values.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if row["n"] and lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return row["n"], lo, hi


def _bin(value: str, lo: float, width: float, bins: int):
    """Bin ``floor((v - lo) / width)``, the maximum in the last bin.

    When the values are equal and so large that widening by 0.5 is lost to
    rounding, the width is 0: the division gives NULL instead of failing, and
    ``least`` (which skips NULL) puts the values in the last bin, with the
    maximum.
    """
    raw = F.floor(F.try_divide(F.col(value) - F.lit(lo), F.lit(width)))
    return F.least(raw, F.lit(bins - 1)).cast("int")


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of the finite values: ``(bin, lower, upper, rows)``.

    Bins span the minimum to the maximum (widened by 0.5 on each side when
    they are equal); the maximum falls in the last bin.  Every bin is listed,
    empty ones with 0; no rows when there are no values.
    """
    spark = df.sparkSession
    schema = StructType(
        [StructField("bin", IntegerType()), StructField("lower", DoubleType()),
         StructField("upper", DoubleType()), StructField("rows", LongType())]
    )
    values = finite_values(df, column)
    n, lo, hi = _edges(values)
    if not n:
        return spark.createDataFrame([], schema)
    width = (hi - lo) / bins
    counts = values.groupBy(_bin("v", lo, width, bins).alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    every = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return every.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def scatter_grid(df: DataFrame, x: str, y: str, bins: int = 10) -> DataFrame:
    """Point counts on a ``bins`` by ``bins`` grid over the rows where both values are finite.

    Each axis is cut like ``histogram``; only cells holding points are listed.
    """
    spark = df.sparkSession
    points = df.where(finite(F.col(x)) & finite(F.col(y))).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    row = points.agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("x0"), F.max("x").alias("x1"),
        F.min("y").alias("y0"), F.max("y").alias("y1"),
    ).first()
    schema = StructType(
        [StructField("x_bin", IntegerType()), StructField("y_bin", IntegerType())]
        + [StructField(c, DoubleType()) for c in ("x_lower", "x_upper", "y_lower", "y_upper")]
        + [StructField("rows", LongType())]
    )
    if not row["n"]:
        return spark.createDataFrame([], schema)

    def axis(lo, hi):
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        return lo, (hi - lo) / bins

    x0, xw = axis(row["x0"], row["x1"])
    y0, yw = axis(row["y0"], row["y1"])
    cells = points.groupBy(
        _bin("x", x0, xw, bins).alias("x_bin"), _bin("y", y0, yw, bins).alias("y_bin")
    ).agg(F.count(F.lit(1)).alias("rows"))
    return cells.select(
        "x_bin",
        "y_bin",
        (F.lit(x0) + F.col("x_bin") * F.lit(xw)).alias("x_lower"),
        (F.lit(x0) + (F.col("x_bin") + 1) * F.lit(xw)).alias("x_upper"),
        (F.lit(y0) + F.col("y_bin") * F.lit(yw)).alias("y_lower"),
        (F.lit(y0) + (F.col("y_bin") + 1) * F.lit(yw)).alias("y_upper"),
        "rows",
    )


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson correlation of ``x`` and ``y`` over rows where both are finite.

    Returns ``(pairs, correlation)``; the coefficient is NULL for fewer than
    two pairs or a constant variable, never an error (``corr`` divides by zero
    there under ANSI mode).
    """
    pairs = df.where(finite(F.col(x)) & finite(F.col(y))).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    return pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y")).alias("correlation"),
    )

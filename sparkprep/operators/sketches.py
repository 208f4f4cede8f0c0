"""Stored quantile summaries that can be merged: any span of months without reading its rows again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.parsing import finite

# Ranks are off by about 0.4% of the rows at this size; a summary takes some ten kilobytes.
SKETCH_SIZE = 800
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def monthly_sketches(df: DataFrame, value: str, day: Column, *, size: int = SKETCH_SIZE) -> DataFrame:
    """One quantile summary per calendar month of ``day``: ``month``, ``n``, ``sketch``.

    Rows without a day, and values that are NULL, NaN or infinite, do not count.  The summaries are small, so store them
    and add new months as they end.
    """
    counted = df.select(F.trunc(day, "month").alias("month"), F.col(value).cast("double").alias("value"))
    counted = counted.where(F.col("month").isNotNull() & finite(F.col("value")))
    return counted.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", F.lit(size)).alias("sketch"))


def span_quantiles(sketches: DataFrame) -> DataFrame:
    """Count and approximate quartiles for every span between two months of ``sketches`` (see ``monthly_sketches``).

    Columns: ``from_month``, ``to_month`` (both included), exact ``n``, ``p25``, ``p50``, ``p75``.  Every month hands its summary to the
    spans that contain it, where they are merged.
    """
    months = sketches.agg(F.array_sort(F.collect_set("month"))).scalar()
    starts = F.explode(F.filter("months", lambda m: m <= F.col("month"))).alias("from_month")
    ends = F.explode(F.filter("months", lambda m: m >= F.col("month"))).alias("to_month")
    spans = sketches.withColumn("months", months).select("*", starts).select("*", ends).groupBy("from_month", "to_month")
    merged = spans.agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("from_month", "to_month", "n", *quantiles)

"""Distribution jobs: the numbers behind the extract's box plot, histogram and scatter plot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.parsing import parse_timestamp
from sparkprep.operators import distributions as dist, sketches
from sparkprep.session import run_folder
from sparkprep.sources.tables import read_table

BINS = 10


def _dump(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchase_dump")


_FINITE_PRICES_SQL = "SELECT price AS v FROM purchase_dump WHERE price IS NOT NULL AND isfinite(price)"

PRICE_BOX_STATS_SQL = f"""
WITH v AS ({_FINITE_PRICES_SQL}),
q AS (SELECT count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.n, f.q1, f.median, f.q3, f.iqr, f.lower_fence, f.upper_fence,
       (SELECT min(v) FROM v WHERE v BETWEEN f.lower_fence AND f.upper_fence) AS lower_whisker,
       (SELECT max(v) FROM v WHERE v BETWEEN f.lower_fence AND f.upper_fence) AS upper_whisker,
       CASE WHEN f.n > 0 THEN (SELECT count(*) FROM v WHERE v < f.lower_fence OR v > f.upper_fence) END AS outliers
FROM f
"""


def price_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of the prices with exact, linearly interpolated quartiles."""
    return dist.box_stats(_dump(spark, folder), "price", exact=True)


def approx_price_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of the prices with approximate quartiles (bounded memory, one pass)."""
    return dist.box_stats(_dump(spark, folder), "price", exact=False)


def approx_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of the prices."""
    return dist.approx_quantiles(_dump(spark, folder), "price", [0.25, 0.5, 0.75])


PRICE_HISTOGRAM_SQL = f"""
WITH v AS ({_FINITE_PRICES_SQL}),
e AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
w AS (SELECT lo, hi, (hi - lo) / {BINS} AS width FROM e WHERE lo IS NOT NULL),
b AS (SELECT CAST(least(floor((v - lo) / width), {BINS - 1}) AS INTEGER) AS bin FROM v, w),
c AS (SELECT bin, count(*) AS rows FROM b GROUP BY bin)
SELECT CAST(r.bin AS INTEGER) AS bin, lo + r.bin * width AS lower, lo + (r.bin + 1) * width AS upper,
       coalesce(c.rows, 0) AS rows
FROM w, (SELECT range AS bin FROM range({BINS})) r LEFT JOIN c ON c.bin = r.bin
"""


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-bin equal-width histogram of the prices."""
    return dist.histogram(_dump(spark, folder), "price", BINS)


BOOK_PRICE_GRID_SQL = f"""
WITH p AS (SELECT CAST(book_id AS DOUBLE) AS x, price AS y FROM purchase_dump
           WHERE book_id IS NOT NULL AND price IS NOT NULL AND isfinite(price)),
e AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM p),
a AS (SELECT CASE WHEN x0 = x1 THEN x0 - 0.5 ELSE x0 END AS xlo, CASE WHEN x0 = x1 THEN x1 + 0.5 ELSE x1 END AS xhi,
             CASE WHEN y0 = y1 THEN y0 - 0.5 ELSE y0 END AS ylo, CASE WHEN y0 = y1 THEN y1 + 0.5 ELSE y1 END AS yhi
      FROM e WHERE x0 IS NOT NULL),
w AS (SELECT xlo, (xhi - xlo) / {BINS} AS xw, ylo, (yhi - ylo) / {BINS} AS yw FROM a),
g AS (SELECT CAST(least(floor((x - xlo) / xw), {BINS - 1}) AS INTEGER) AS x_bin,
             CAST(least(floor((y - ylo) / yw), {BINS - 1}) AS INTEGER) AS y_bin FROM p, w)
SELECT x_bin, y_bin, xlo + x_bin * xw AS x_lower, xlo + (x_bin + 1) * xw AS x_upper,
       ylo + y_bin * yw AS y_lower, ylo + (y_bin + 1) * yw AS y_upper, count(*) AS rows
FROM g, w GROUP BY ALL
"""


def book_price_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts on a ten by ten grid of book id against price."""
    return dist.scatter_grid(_dump(spark, folder), "book_id", "price", BINS)


def book_price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of book id and price over rows where both are finite."""
    return dist.correlation(_dump(spark, folder), "book_id", "price")


BOOK_PRICE_CORRELATION_SQL = """
SELECT count(*) AS pairs,
       CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END
         AS correlation
FROM (SELECT CAST(book_id AS DOUBLE) AS x, price AS y FROM purchase_dump
      WHERE book_id IS NOT NULL AND price IS NOT NULL AND isfinite(price))
"""


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct buyers in the shop table (HyperLogLog++, about 1% error)."""
    purchases = read_table(spark, folder, "purchases")
    return purchases.agg(F.approx_count_distinct("user_id", rsd=0.01).cast("bigint").alias("distinct_users"))


def price_sketches_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price quartiles of every span of months, from one stored summary per month."""
    path = run_folder(spark, "price-sketches")
    dump = read_table(spark, folder, "purchase_dump")
    sketches.monthly_sketches(dump, "price", parse_timestamp("timestamp")).write.parquet(path)
    return sketches.span_quantiles(spark.read.parquet(path))

"""Profiling jobs on the raw extract: shape, counts, moments, quartiles, formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkprep.functions.parsing import LOWER_ID_PATTERN, MIXED_ID_PATTERN
from sparkprep.operators import profile
from sparkprep.sources.tables import read_table


def _dump(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchase_dump")


PROFILE_SHAPE_SQL = """
SELECT c.column_name, c.position, c.data_type, n.row_count, 5 AS column_count
FROM (VALUES ('timestamp', 1, 'string'), ('user_id', 2, 'string'), ('book_id', 3, 'bigint'),
             ('country', 4, 'string'), ('price', 5, 'double')) c(column_name, position, data_type),
     (SELECT count(*) AS row_count FROM purchase_dump) n
"""


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and each column's name, position and type."""
    return profile.shape(_dump(spark, folder))


def _per_column_sql(expr: str, name: str) -> str:
    cols = ["timestamp", "user_id", "book_id", "country", "price"]
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({expr.format(c=c)} AS BIGINT) AS {name} FROM purchase_dump" for c in cols
    )


NON_NULL_COUNTS_SQL = _per_column_sql("count({c})", "non_null")
NULL_COUNTS_SQL = _per_column_sql("count(*) - count({c})", "nulls")


def non_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Present values of every column."""
    return profile.non_null_counts(_dump(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values of every column."""
    return profile.null_counts(_dump(spark, folder))


PRICE_DESCRIBE_SQL = """
SELECT 'book_id' AS column_name, count(book_id) AS count, avg(book_id) AS mean, stddev_samp(book_id) AS stddev,
       CAST(min(book_id) AS DOUBLE) AS min, CAST(max(book_id) AS DOUBLE) AS max FROM purchase_dump
UNION ALL
SELECT 'price', count(p), avg(p), stddev_samp(p), min(p), max(p)
FROM (SELECT CASE WHEN NOT isnan(price) THEN price END AS p FROM purchase_dump)
"""


def price_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of the numeric columns."""
    return profile.describe_numeric(_dump(spark, folder), ["book_id", "price"])


DUMP_SUMMARY_SQL = """
WITH v AS (SELECT 'book_id' AS c, CAST(book_id AS DOUBLE) AS x FROM purchase_dump WHERE book_id IS NOT NULL
           UNION ALL
           SELECT 'price', price FROM purchase_dump WHERE price IS NOT NULL AND NOT isnan(price)),
r AS (SELECT c, x, count(*) OVER (PARTITION BY c ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
             count(*) OVER (PARTITION BY c) AS n FROM v),
q AS (SELECT c, min(x) FILTER (WHERE le >= 0.25 * n) AS p25, min(x) FILTER (WHERE le >= 0.5 * n) AS p50,
             min(x) FILTER (WHERE le >= 0.75 * n) AS p75, avg(x) AS mean, stddev_samp(x) AS stddev,
             min(x) AS min, max(x) AS max FROM r GROUP BY c),
t AS (SELECT 'timestamp' AS c, count(timestamp) AS cnt, min(timestamp) AS lo, max(timestamp) AS hi FROM purchase_dump
      UNION ALL SELECT 'user_id', count(user_id), min(user_id), max(user_id) FROM purchase_dump
      UNION ALL SELECT 'country', count(country), min(country), max(country) FROM purchase_dump
      UNION ALL SELECT 'book_id', count(book_id), NULL, NULL FROM purchase_dump
      UNION ALL SELECT 'price', count(price), NULL, NULL FROM purchase_dump)
SELECT t.c AS column_name, t.cnt AS count, q.mean, q.stddev, q.min, q.p25, q.p50, q.p75, q.max,
       t.lo AS min_text, t.hi AS max_text
FROM t LEFT JOIN q ON t.c = q.c
"""


def dump_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every column summarised: counts, moments, discrete quartiles and text extremes."""
    return profile.summary(_dump(spark, folder))


COUNTRY_DISTINCT_COUNT_SQL = "SELECT count(*) AS distinct_countries FROM (SELECT DISTINCT country FROM purchase_dump)"


def country_distinct_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct country spellings, a missing country counting as one."""
    return profile.distinct_count(_dump(spark, folder), "country").withColumnRenamed(
        "distinct_values", "distinct_countries"
    )


USER_ID_FORMAT_COUNTS_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE regexp_full_match(user_id, '[A-Za-z0-9]{8}')) AS mixed_case_matches,
       count(*) FILTER (WHERE regexp_full_match(user_id, '[a-z0-9]{8}')) AS lower_case_matches
FROM purchase_dump
"""


def user_id_format_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose user id has the expected format, in either case and in lower case, against all rows."""
    return profile.pattern_counts(
        _dump(spark, folder),
        "user_id",
        {"mixed_case_matches": MIXED_ID_PATTERN, "lower_case_matches": LOWER_ID_PATTERN},
    )


PROFILE_PURCHASE_DUMP_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {i} AS position, '{t}' AS data_type, count(*) AS row_count,
               count({c}) AS non_null, count(*) - count({c}) AS nulls,
               count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_values
        FROM purchase_dump"""
    for i, (c, t) in enumerate(
        [("timestamp", "string"), ("user_id", "string"), ("book_id", "bigint"), ("country", "string"), ("price", "double")],
        start=1,
    )
)


def profile_purchase_dump(spark: SparkSession, folder: str) -> DataFrame:
    """The profiling step: each column's type and counts of present, missing and distinct values."""
    return profile.column_profile(_dump(spark, folder))


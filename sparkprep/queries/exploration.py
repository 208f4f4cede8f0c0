"""Exploring the raw extract: filters, sorted views, previews and SQL over a named view.

These are the DataFrame and SQL one-liners an analyst runs before cleansing;
each keeps the extract's five columns unchanged.  Sorted outputs order text in
code-point order (Spark compares UTF-8 bytes) with NULL first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.parsing import LOWER_ID_PATTERN, matches
from sparkprep.sources.tables import read_table

DUMP_VIEW = "purchase_dump_raw"
PREVIEW_ROWS = 100
# The number of country spellings an analyst lists at once (the clean country list has 58).
COUNTRY_PAGE = 58


def _dump(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchase_dump")


def _register(spark: SparkSession, folder: str) -> str:
    _dump(spark, folder).createOrReplaceTempView(DUMP_VIEW)
    return DUMP_VIEW


DUMP_PRICE_AT_LEAST_SQL = "SELECT * FROM purchase_dump WHERE price >= 1 AND NOT isnan(price)"


def dump_price_at_least(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows whose price is a number of at least one dollar (NaN and NULL dropped)."""
    p = F.col("price")
    return _dump(spark, folder).where((p >= 1) & ~F.isnan(p))


DUMP_COUNTRY_EQUALS_SQL = "SELECT * FROM purchase_dump WHERE country = 'Canada'"


def dump_country_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows whose country is exactly ``Canada`` (case- and space-sensitive)."""
    return _dump(spark, folder).where(F.col("country") == F.lit("Canada"))


DUMP_MISSING_USER_SQL = "SELECT * FROM purchase_dump WHERE user_id IS NULL"


def dump_missing_user(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows without a user id; empty text is not missing."""
    return _dump(spark, folder).where(F.col("user_id").isNull())


DUMP_VALID_USER_ROWS_SQL = "SELECT * FROM purchase_dump WHERE regexp_full_match(user_id, '[a-z0-9]{8}')"


def dump_valid_user_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows whose user id is exactly eight a-z or 0-9 characters."""
    return _dump(spark, folder).where(matches(F.col("user_id"), LOWER_ID_PATTERN))


DUMP_USER_NOT_RLIKE_SQL = "SELECT * FROM purchase_dump WHERE NOT regexp_full_match(user_id, '[a-z0-9]{8}')"


def dump_user_not_rlike(spark: SparkSession, folder: str) -> DataFrame:
    """SQL check: rows whose present user id breaks the format; NULL ids are not returned."""
    view = _register(spark, folder)
    return spark.sql(f"SELECT * FROM {view} WHERE user_id NOT RLIKE :pattern", args={"pattern": LOWER_ID_PATTERN})


SORTED_DUMP_SQL = "SELECT * FROM purchase_dump ORDER BY country NULLS FIRST"


def sorted_dump(spark: SparkSession, folder: str) -> DataFrame:
    """All extract rows in ascending country order, NULL first.

    The other columns and finally the row's position are added as
    tie-breakers: the order within a country is free, and range partitioning
    on a key that no two rows share splits a dominant country, even one made
    of identical rows, over many tasks instead of sorting it in one.
    """
    dump = _dump(spark, folder).withColumn("__position", F.monotonically_increasing_id())
    ordered = dump.orderBy(F.col("country").asc_nulls_first(), "timestamp", "user_id", "book_id", "price", "__position")
    return ordered.drop("__position")


DUMP_FIRST_ROWS_SQL = """
SELECT * FROM purchase_dump
ORDER BY timestamp NULLS FIRST, user_id NULLS FIRST, book_id NULLS FIRST, country NULLS FIRST, price NULLS FIRST
LIMIT 100
"""


def dump_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 rows in a repeatable total order (a top-k, no full sort)."""
    cols = ["timestamp", "user_id", "book_id", "country", "price"]
    return _dump(spark, folder).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(PREVIEW_ROWS)


COUNTRY_VALUES_SQL = "SELECT DISTINCT country FROM purchase_dump ORDER BY country NULLS FIRST"


def country_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct country spelling, in code-point order with NULL first."""
    return _dump(spark, folder).select("country").distinct().orderBy(F.col("country").asc_nulls_first())


FIRST_COUNTRIES_SQL = f"{COUNTRY_VALUES_SQL} LIMIT {COUNTRY_PAGE}"


def first_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The first 58 distinct country spellings in code-point order."""
    return country_values(spark, folder).limit(COUNTRY_PAGE)


SQL_DUMP_SCAN_SQL = "SELECT * FROM purchase_dump"


def sql_dump_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The raw extract registered as a view and read back in full with SQL."""
    view = _register(spark, folder)
    return spark.sql(f"SELECT * FROM {view}")


SQL_COUNTRY_VALUES_SQL = COUNTRY_VALUES_SQL


def sql_country_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct countries in order, in SQL over the raw view."""
    view = _register(spark, folder)
    return spark.sql(f"SELECT DISTINCT country FROM {view} ORDER BY country")

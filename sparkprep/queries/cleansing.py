"""Cleansing jobs on the analysts' purchase extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.parsing import LOWER_ID_PATTERN, parse_timestamp
from sparkprep.operators.cleanse import (
    correct_values,
    fill_missing,
    fixes_for,
    invalid_rows,
    outlier_keys,
    suggested_fixes,
)
from sparkprep.operators.similarity import misspelling_candidates, proposed_fixes
from sparkprep.plans import load
from sparkprep.plans.cleanse import MISSING_USER, PRICE_REVIEW_THRESHOLD, cleanse_dump, quality_checks, quarantine_reasons
from sparkprep.session import run_database, run_folder
from sparkprep.sinks.csv import read_csv, write_csv
from sparkprep.sources.schemas import CLEANED_DUMP
from sparkprep.sources.tables import read_table

# Shared DuckDB fragments for the statements below.
_TS_PARSED_SQL = (
    "CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END"
)
_FIXED_SQL = """
WITH c AS (SELECT DISTINCT wrong_value, right_value FROM value_fixes WHERE column_name = 'country'),
     u AS (SELECT DISTINCT wrong_value, right_value FROM value_fixes WHERE column_name = 'user_id')
"""


def _dump(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchase_dump")


def _fixes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "value_fixes")


def cleansed(spark: SparkSession, folder: str) -> DataFrame:
    """The cleansed extract as a lazy plan."""
    return cleanse_dump(_dump(spark, folder), _fixes(spark, folder))


CLEANSE_PURCHASE_DUMP_SQL = _FIXED_SQL + f"""
SELECT {_TS_PARSED_SQL} AS timestamp,
       coalesce(u.right_value, d.user_id, '{MISSING_USER}') AS user_id,
       d.book_id,
       coalesce(c.right_value, d.country) AS country,
       d.price
FROM purchase_dump d
LEFT JOIN c ON d.country = c.wrong_value
LEFT JOIN u ON d.user_id = u.wrong_value
"""


def cleanse_purchase_dump(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cleansing job: cleanse the extract and write it as CSV part files.

    Returns the cleansed rows.
    """
    out = cleansed(spark, folder)
    write_csv(out, f"{run_folder(spark, 'cleansed')}/parts")
    return out


PARSE_DUMP_TIMESTAMPS_SQL = f"SELECT timestamp AS timestamp_text, {_TS_PARSED_SQL} AS parsed FROM purchase_dump"


def parse_dump_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The extract's timestamp text next to its parsed wall-clock value (NULL when invalid)."""
    dump = _dump(spark, folder)
    return dump.select(F.col("timestamp").alias("timestamp_text"), parse_timestamp(F.col("timestamp")).alias("parsed"))


CORRECT_COUNTRIES_SQL = _FIXED_SQL + """
SELECT d.timestamp, d.user_id, d.book_id, coalesce(c.right_value, d.country) AS country, d.price
FROM purchase_dump d LEFT JOIN c ON d.country = c.wrong_value
"""


def correct_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Replace listed misspelt countries by exact whole-text match."""
    return correct_values(_dump(spark, folder), "country", fixes_for(_fixes(spark, folder), "country"))


REPAIR_USER_IDS_SQL = _FIXED_SQL + """
SELECT d.timestamp, coalesce(u.right_value, d.user_id) AS user_id, d.book_id, d.country, d.price
FROM purchase_dump d LEFT JOIN u ON d.user_id = u.wrong_value
"""


def repair_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Replace listed bad user ids by their correct values (a lookup, not a rule)."""
    return correct_values(_dump(spark, folder), "user_id", fixes_for(_fixes(spark, folder), "user_id"))


FILL_MISSING_USERS_SQL = f"""
SELECT timestamp, coalesce(user_id, '{MISSING_USER}') AS user_id, book_id, country, price FROM purchase_dump
"""


def fill_missing_users(spark: SparkSession, folder: str) -> DataFrame:
    """Replace missing user ids by the analysts' sentinel ``00000000``."""
    return fill_missing(_dump(spark, folder), {"user_id": MISSING_USER})


INVALID_USER_ROWS_SQL = """
SELECT DISTINCT * FROM purchase_dump
WHERE user_id IS NULL OR NOT regexp_full_match(user_id, '[a-z0-9]{8}')
"""


def invalid_user_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct extract rows whose user id is missing or not eight a-z/0-9 characters."""
    return invalid_rows(_dump(spark, folder), "user_id", LOWER_ID_PATTERN)


INVALID_USERS_AFTER_REPAIR_SQL = f"SELECT DISTINCT * FROM ({REPAIR_USER_IDS_SQL}) r " + (
    "WHERE user_id IS NULL OR NOT regexp_full_match(user_id, '[a-z0-9]{8}')"
)


def invalid_users_after_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows still missing or malformed after the listed user-id repairs."""
    return invalid_rows(repair_user_ids(spark, folder), "user_id", LOWER_ID_PATTERN)


OUTLIER_BOOKS_SQL = f"""
SELECT DISTINCT book_id FROM purchase_dump WHERE NOT isnan(price) AND price > {PRICE_REVIEW_THRESHOLD}
"""


def outlier_books(spark: SparkSession, folder: str) -> DataFrame:
    """Books sold for more than 80 dollars, to be checked by hand; rows stay unchanged."""
    return outlier_keys(_dump(spark, folder), "price", "book_id", PRICE_REVIEW_THRESHOLD)


QUALITY_CHECKS_SQL = _FIXED_SQL + f""",
r AS (SELECT d.*, {_TS_PARSED_SQL} AS ts, coalesce(u.right_value, d.user_id, '{MISSING_USER}') AS cu,
             coalesce(c.right_value, d.country) AS cc
      FROM purchase_dump d LEFT JOIN c ON d.country = c.wrong_value LEFT JOIN u ON d.user_id = u.wrong_value)
SELECT 'raw' AS stage, 'timestamp_unparsed' AS rule, count(*) FILTER (WHERE ts IS NULL) AS violations FROM r
UNION ALL SELECT 'raw' AS stage, 'user_id_null' AS rule, count(*) FILTER (WHERE user_id IS NULL) AS violations FROM r
UNION ALL SELECT 'raw' AS stage, 'user_id_invalid' AS rule, count(*) FILTER (WHERE user_id IS NOT NULL AND NOT regexp_full_match(user_id, '[a-z0-9]{{8}}')) AS violations FROM r
UNION ALL SELECT 'raw' AS stage, 'listed_wrong_country' AS rule, count(*) FILTER (WHERE country IN (SELECT wrong_value FROM c)) AS violations FROM r
UNION ALL SELECT 'raw' AS stage, 'listed_wrong_user_id' AS rule, count(*) FILTER (WHERE user_id IN (SELECT wrong_value FROM u)) AS violations FROM r
UNION ALL SELECT 'raw' AS stage, 'price_missing' AS rule, count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS violations FROM r
UNION ALL SELECT 'raw' AS stage, 'price_over_80' AS rule, count(*) FILTER (WHERE NOT isnan(price) AND price > 80) AS violations FROM r
UNION ALL SELECT 'cleaned' AS stage, 'timestamp_unparsed' AS rule, count(*) FILTER (WHERE ts IS NULL) AS violations FROM r
UNION ALL SELECT 'cleaned' AS stage, 'user_id_null' AS rule, count(*) FILTER (WHERE cu IS NULL) AS violations FROM r
UNION ALL SELECT 'cleaned' AS stage, 'user_id_invalid' AS rule, count(*) FILTER (WHERE cu IS NOT NULL AND NOT regexp_full_match(cu, '[a-z0-9]{{8}}')) AS violations FROM r
UNION ALL SELECT 'cleaned' AS stage, 'listed_wrong_country' AS rule, count(*) FILTER (WHERE cc IN (SELECT wrong_value FROM c)) AS violations FROM r
UNION ALL SELECT 'cleaned' AS stage, 'listed_wrong_user_id' AS rule, count(*) FILTER (WHERE cu IN (SELECT wrong_value FROM u)) AS violations FROM r
UNION ALL SELECT 'cleaned' AS stage, 'price_missing' AS rule, count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS violations FROM r
UNION ALL SELECT 'cleaned' AS stage, 'price_over_80' AS rule, count(*) FILTER (WHERE NOT isnan(price) AND price > 80) AS violations FROM r
"""


def quality_checks_report(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each cleansing rule before and after cleansing."""
    return quality_checks(_dump(spark, folder), _fixes(spark, folder))


QUARANTINE_BAD_DUMP_ROWS_SQL = f"""
SELECT *, CASE WHEN timestamp IS NULL THEN 'bad_timestamp'
               WHEN NOT regexp_full_match(user_id, '[a-z0-9]{{8}}') THEN 'bad_user_id'
               WHEN price IS NULL OR isnan(price) THEN 'bad_price' END AS reject_reason
FROM ({CLEANSE_PURCHASE_DUMP_SQL}) c
"""


def quarantine_bad_dump_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split the cleansed extract into loadable rows and quarantined rows with a reason.

    Both outputs are written in one pass, as Parquet partitioned by outcome
    (``outcome=loaded`` and ``outcome=quarantined``).  Returns all rows, read
    back from what was written.
    """
    out = quarantine_reasons(cleansed(spark, folder))
    path = run_folder(spark, "quarantine")
    outcome = F.when(F.col("reject_reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantined"))
    out.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    return spark.read.parquet(path).select(*out.columns)


SQL_COUNTRY_CORRECT_SQL = """
SELECT timestamp, user_id, book_id, CASE WHEN country = 'Japane' THEN 'Japan' ELSE country END AS country, price
FROM purchase_dump
"""


def sql_country_correct(spark: SparkSession, folder: str) -> DataFrame:
    """Correct ``Japane`` to ``Japan`` in a SQL projection over the raw extract as a view."""
    _dump(spark, folder).createOrReplaceTempView("purchase_dump_raw")
    return spark.sql(
        """
        SELECT timestamp, user_id, book_id,
               CASE WHEN country = 'Japane' THEN 'Japan' ELSE country END AS country,
               price
        FROM purchase_dump_raw
        """
    )


def dedupe_cleaned_dump(spark: SparkSession, folder: str) -> DataFrame:
    """The cleansed extract with repeated rows removed (NULL equals NULL, NaN equals NaN)."""
    return cleansed(spark, folder).distinct()


DEDUPE_CLEANED_DUMP_SQL = f"SELECT DISTINCT * FROM ({CLEANSE_PURCHASE_DUMP_SQL}) c"


def write_cleaned_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleansed extract as CSV part files with headers into a new folder; read it back."""
    path = f"{run_folder(spark, 'cleansed-csv')}/out"
    write_csv(cleansed(spark, folder), path)
    return read_csv(spark, path, CLEANED_DUMP)


def country_misspelling_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Country spellings paired with a more frequent spelling within edit distance 2."""
    return misspelling_candidates(_dump(spark, folder), "country", max_distance=2)


SUGGESTED_USER_ID_FIXES_SQL = """
WITH bad AS (SELECT user_id AS wrong_value, count(*) AS rows FROM purchase_dump
             WHERE user_id IS NOT NULL AND NOT regexp_full_match(user_id, '[a-z0-9]{8}') GROUP BY user_id),
c AS (SELECT wrong_value, rows, 'trimmed' AS rule, regexp_replace(wrong_value, '^\\s+|\\s+$', '', 'g') AS right_value FROM bad
      UNION ALL SELECT wrong_value, rows, 'lower_cased', lower(wrong_value) FROM bad
      UNION ALL SELECT wrong_value, rows, 'cut_padding',
                       CASE WHEN suffix(wrong_value, '00') THEN left(wrong_value, length(wrong_value) - 2) END FROM bad)
SELECT DISTINCT wrong_value, right_value, rule, rows FROM c
WHERE regexp_full_match(right_value, '[a-z0-9]{8}') AND right_value IN (SELECT user_id FROM purchases)
"""


def suggested_user_id_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections for malformed user ids in the extract, each confirmed by the shop's purchase table.

    The result extends the analysts' fix list: ``(wrong_value, right_value, rule, rows)``.
    """
    return suggested_fixes(_dump(spark, folder), "user_id", read_table(spark, folder, "purchases"), LOWER_ID_PATTERN)


def country_fix_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed fix-list rows for country spellings: each likely misspelling to its most frequent similar spelling."""
    return proposed_fixes(misspelling_candidates(_dump(spark, folder), "country", max_distance=2), "country")


LOAD_CLEANED_DUMP_SQL = f"""
SELECT DISTINCT c.timestamp, c.user_id, c.book_id, c.country, c.price, r.conversion_rate, c.price * r.conversion_rate AS THBPrice
FROM ({QUARANTINE_BAD_DUMP_ROWS_SQL}) c LEFT JOIN daily_rates r
  ON regexp_full_match(r.date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(r.date AS DATE) = CAST(c.timestamp AS DATE)
WHERE reject_reason IS NULL
"""


def load_cleaned_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse the extract, set bad rows aside, and load the others once each with their price in baht.

    Returns the warehouse table afterwards.
    """
    table = f"`{run_database(spark, 'warehouse')}`.`cleaned_purchases`"
    load.load_cleaned_dump(_dump(spark, folder), _fixes(spark, folder), read_table(spark, folder, "daily_rates"), table, run_folder(spark, "warehouse"))
    return spark.table(table)

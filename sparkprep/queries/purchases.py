"""Jobs on the shop's purchase table: deduplication, audits, activity, incremental extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sparkprep.plans import buyers, reports
from sparkprep.plans.extract import incremental_extract, store_mark
from sparkprep.queries.enrichment import ENRICH_PURCHASES_SQL
from sparkprep.session import run_folder
from sparkprep.sources.tables import read_table


def _purchases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "purchases")


DEDUPE_PURCHASES_SQL = "SELECT DISTINCT * FROM purchases"


def dedupe_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """One row per purchase id; repeated deliveries are identical copies."""
    return _purchases(spark, folder).dropDuplicates(["txn_id"])


DUPLICATE_PURCHASE_ROWS_SQL = "SELECT txn_id, count(*) AS copies FROM purchases GROUP BY txn_id HAVING count(*) > 1"


def duplicate_purchase_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase ids delivered more than once, with their number of copies."""
    return reports.repeated_keys(_purchases(spark, folder), "txn_id")


LATE_PURCHASE_ROWS_SQL = """
SELECT DISTINCT txn_id, timestamp, inserted_at, date_diff('second', timestamp, inserted_at) AS lateness_seconds
FROM purchases WHERE date_diff('second', timestamp, inserted_at) >= 86400
"""


def late_purchase_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases that reached the table a day or more after they happened."""
    return reports.late_rows(_purchases(spark, folder))


COUNTRY_PURCHASE_COUNTS_SQL = """
SELECT country, count(DISTINCT txn_id) AS purchases, count(DISTINCT user_id) AS buyers,
       min(timestamp) AS first_purchase, max(timestamp) AS last_purchase
FROM purchases GROUP BY country
"""


def country_purchase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct purchases and buyers and the first and last purchase time per country."""
    return reports.country_activity(_purchases(spark, folder))


PURCHASES_MISSING_CATALOG_SQL = """
SELECT book_id, count(*) AS purchase_rows FROM purchases
WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT Book_ID FROM audiobooks WHERE Book_ID IS NOT NULL)
GROUP BY book_id
"""


def purchases_missing_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Book ids that purchases refer to but the catalog lacks, with their purchase rows."""
    return reports.missing_lookup_keys(
        _purchases(spark, folder), "book_id", read_table(spark, folder, "audiobooks"), "Book_ID", "purchase_rows"
    )


PURCHASES_MISSING_FROM_DUMP_SQL = """
SELECT strftime(timestamp, '%Y-%m-%d %H:%M:%S') AS timestamp, user_id, book_id, country FROM purchases
EXCEPT
SELECT timestamp, user_id, book_id, country FROM purchase_dump
"""


def purchases_missing_from_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct purchases (timestamp text, user, book, country) with no identical row in the extract."""
    shop = reports.purchase_rows_as_text(_purchases(spark, folder))
    dump = read_table(spark, folder, "purchase_dump").select("timestamp", "user_id", "book_id", "country")
    return reports.rows_missing_from(shop, dump)


# The mark the previous run stored; the job resumes after it.
PREVIOUS_MARK = dt.datetime(2021, 1, 1, 0, 0, 0)

INCREMENTAL_PURCHASE_EXTRACT_SQL = "SELECT * FROM purchases WHERE inserted_at > TIMESTAMP '2021-01-01 00:00:00'"


def incremental_purchase_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases that arrived after the stored high-water mark; the mark then advances.

    The state folder starts with the previous run's mark; the job reads it,
    writes the new rows, and only then stores the new mark.  Returns the rows
    of this run's extract.
    """
    state = run_folder(spark, "incremental")
    marks = f"{state}/marks"
    store_mark(spark, marks, PREVIOUS_MARK)
    result = incremental_extract(_purchases(spark, folder), marks, f"{state}/extracts")
    return spark.read.parquet(result.path)



def arrival_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day, how many purchases arrived and how late, to size the streaming watermark."""
    return reports.arrival_delays(_purchases(spark, folder))


REPEAT_BUYER_SHARE_SQL = """
WITH b AS (SELECT country, CAST(date_trunc('month', timestamp) AS DATE) AS month, user_id,
                  count(DISTINCT txn_id) AS purchases
           FROM purchases WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT country, month, count(*) AS buyers, count(*) FILTER (WHERE purchases > 1) AS repeat_buyers,
       count(*) FILTER (WHERE purchases > 1) / count(*) AS repeat_share
FROM b GROUP BY country, month
"""


def repeat_buyer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and month, the share of buyers with more than one distinct purchase (retention view)."""
    return reports.repeat_buyers(_purchases(spark, folder))


BUYER_RETENTION_COHORTS_SQL = """
WITH b AS (SELECT DISTINCT user_id, CAST(date_trunc('month', timestamp) AS DATE) AS month FROM purchases WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM b GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS cohort_buyers FROM c GROUP BY 1),
a AS (SELECT cohort_month, month, count(*) AS active FROM b JOIN c USING (user_id) GROUP BY ALL),
g AS (SELECT cohort_month, cohort_buyers, unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(month) FROM b)))) AS m FROM n)
SELECT g.cohort_month, CAST(m AS INTEGER) AS months_since, cohort_buyers,
       coalesce(active, 0) AS active_buyers, coalesce(active, 0) / cohort_buyers AS retention
FROM g LEFT JOIN a ON a.cohort_month = g.cohort_month AND date_diff('month', g.cohort_month, a.month) = m
"""


def buyer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each month's new buyers buy again in every later month."""
    return buyers.retention_cohorts(_purchases(spark, folder))


NEW_BUYERS_BY_DAY_SQL = """
WITH b AS (SELECT DISTINCT user_id, CAST(timestamp AS DATE) AS day FROM purchases WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS day FROM b GROUP BY 1),
g AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT day, (SELECT count(*) FROM b WHERE b.day = g.day) AS buyers, (SELECT count(*) FROM f WHERE f.day = g.day) AS new_buyers,
       (SELECT count(DISTINCT user_id) FROM b WHERE b.day BETWEEN g.day - 27 AND g.day) AS buyers_28_days,
       (SELECT count(*) FROM f WHERE f.day <= g.day) AS buyers_to_date
FROM g
"""


def new_buyers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Active, new and total buyers of each day, and those of the last four weeks."""
    return buyers.daily_buyers(_purchases(spark, folder))


BUYER_VALUE_SCORES_SQL = f"""
WITH e AS (SELECT DISTINCT txn_id, user_id, timestamp, THBPrice FROM ({ENRICH_PURCHASES_SQL}) WHERE user_id IS NOT NULL),
b AS (SELECT user_id, max(timestamp) AS last_purchase, count(*) AS purchases, coalesce(sum(THBPrice), 0) AS thb_spent FROM e GROUP BY 1),
r AS (SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY last_purchase) - 1 AS r, rank() OVER (ORDER BY purchases) - 1 AS f,
             rank() OVER (ORDER BY round(thb_spent)) - 1 AS v FROM b)
SELECT user_id, last_purchase, purchases, thb_spent, 1 + 5 * r // n AS recency_score, 1 + 5 * f // n AS frequency_score,
       1 + 5 * v // n AS value_score
FROM r
"""


def buyer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer scored from 1 to 5 by how recently, how often and for how much they bought."""
    return buyers.buyer_scores(_purchases(spark, folder), *(read_table(spark, folder, name) for name in ("audiobooks", "daily_rates")))


BOOKS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, book_id FROM purchases WHERE user_id IS NOT NULL AND book_id IS NOT NULL),
n AS (SELECT book_id, count(*) AS buyers FROM b GROUP BY 1),
p AS (SELECT x.book_id AS book_a, y.book_id AS book_b, count(*) AS buyers_both
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.book_id < y.book_id GROUP BY ALL HAVING count(*) >= 20)
SELECT book_a, book_b, a.buyers AS buyers_a, c.buyers AS buyers_b, buyers_both,
       buyers_both * (SELECT count(DISTINCT user_id) FROM b) / (a.buyers * c.buyers) AS lift
FROM p JOIN n a ON a.book_id = book_a JOIN n c ON c.book_id = book_b
"""


def books_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of books that at least 20 buyers have both bought, for suggestions on the shop's book pages."""
    return buyers.books_sharing_buyers(_purchases(spark, folder))

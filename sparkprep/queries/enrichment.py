"""Enrichment jobs and the dashboard reports built on the enriched purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkprep.operators.joins import join_by_day
from sparkprep.plans import reports
from sparkprep.plans.enrich import enrich_purchases as enrich
from sparkprep.plans.enrich import enrich_sales_counts
from sparkprep.session import run_folder
from sparkprep.sinks.csv import write_csv
from sparkprep.sinks.tables import saved
from sparkprep.sources.tables import read_table

# DuckDB: the purchases joined to the catalog and the exact-day rate, price parsed.
_RATE_DAYS_SQL = """
SELECT CAST(date AS DATE) AS day, conversion_rate FROM daily_rates
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
"""
_PRICE_TEXT_SQL = "regexp_replace(replace(a.Price, '$', ''), '^\\s+|\\s+$', '', 'g')"

ENRICH_PURCHASES_SQL = f"""
SELECT p.txn_id, p.timestamp, p.user_id, p.country, p.inserted_at,
       a.Book_ID, a.Book_Title, a.Book_Subtitle, a.Book_Author, a.Book_Narrator, a.Audio_Runtime,
       a.Audiobook_Type, a.Categories, a.Rating, a.Total_No__of_Ratings,
       x.price AS Price, r.conversion_rate, x.price * r.conversion_rate AS THBPrice
FROM purchases p
LEFT JOIN audiobooks a ON p.book_id = a.Book_ID
LEFT JOIN ({_RATE_DAYS_SQL}) r ON CAST(p.timestamp AS DATE) = r.day
CROSS JOIN LATERAL (
  SELECT CASE WHEN regexp_full_match({_PRICE_TEXT_SQL}, '[0-9]+(\\.[0-9]+)?')
              THEN CAST({_PRICE_TEXT_SQL} AS DOUBLE) END AS price) x
"""


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched purchases as a lazy plan over the three source tables."""
    return enrich(*_sources(spark, folder))


def _sources(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in ("purchases", "audiobooks", "daily_rates")]


def enrich_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship job: each purchase with catalog details, the day's rate and the price in baht.

    The three inputs are read with declared schemas and the enriched rows are
    exported as CSV part files with headers.  Returns the enriched rows, saved
    so that the export and the result share one catalog join.
    """
    base = run_folder(spark, "enriched")
    out = saved(enriched(spark, folder), f"{base}/rows")
    write_csv(out, f"{base}/csv")
    return out


PURCHASES_WITH_RATE_SQL = f"""
SELECT p.*, r.conversion_rate FROM purchases p LEFT JOIN ({_RATE_DAYS_SQL}) r ON CAST(p.timestamp AS DATE) = r.day
"""


def purchases_with_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with the USD to THB rate of its exact calendar day (NULL if none)."""
    purchases = read_table(spark, folder, "purchases")
    return join_by_day(purchases, read_table(spark, folder, "daily_rates"), "timestamp", "date", ["conversion_rate"])


DAILY_THB_REVENUE_SQL = f"""
SELECT CAST(timestamp AS DATE) AS day, country, count(*) AS purchases,
       sum(Price) AS usd_revenue, sum(THBPrice) AS thb_revenue
FROM ({ENRICH_PURCHASES_SQL}) e GROUP BY ALL
"""


def daily_thb_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and dollar and baht revenue per calendar day and buyer country."""
    return reports.daily_revenue(enrich_sales_counts(*_sources(spark, folder), "country"))


TOP_BOOKS_BY_THB_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY thb_revenue DESC NULLS LAST, Book_ID) AS INTEGER) AS rank, *
FROM (SELECT Book_ID, any_value(Book_Title) AS Book_Title, count(*) AS purchases, sum(THBPrice) AS thb_revenue
      FROM ({ENRICH_PURCHASES_SQL}) e WHERE Book_ID IS NOT NULL GROUP BY Book_ID)
ORDER BY rank LIMIT 10
"""


def top_books_by_thb_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten books that earned the most baht."""
    return reports.top_books(enrich_sales_counts(*_sources(spark, folder)), 10)


DAYS_MISSING_RATE_SQL = f"""
WITH d AS (SELECT CAST(timestamp AS DATE) AS day, count(*) AS purchase_rows FROM purchases GROUP BY 1),
r AS (SELECT day, bool_or(conversion_rate IS NOT NULL) AS usable FROM ({_RATE_DAYS_SQL}) GROUP BY day)
SELECT d.day, d.purchase_rows, r.usable IS NOT NULL AS has_rate_row
FROM d LEFT JOIN r ON d.day = r.day WHERE NOT coalesce(r.usable, false)
"""


def days_missing_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days with purchases but no usable rate."""
    return reports.days_without_rate(read_table(spark, folder, "purchases"), read_table(spark, folder, "daily_rates"))


CATEGORY_THB_REVENUE_SQL = f"""
SELECT category, count(*) AS purchases, sum(Price) AS usd_revenue, sum(THBPrice) AS thb_revenue
FROM (SELECT DISTINCT e.rowid_, trim(c.category) AS category, e.Price, e.THBPrice
      FROM (SELECT row_number() OVER () AS rowid_, * FROM ({ENRICH_PURCHASES_SQL})) e,
           unnest(string_split(e.Categories, ',')) AS c(category)
      WHERE e.Categories IS NOT NULL)
WHERE category <> ''
GROUP BY category
"""


def category_thb_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and dollar and baht revenue per catalog category, for the dashboard's category view."""
    return reports.category_revenue(enrich_sales_counts(*_sources(spark, folder)))

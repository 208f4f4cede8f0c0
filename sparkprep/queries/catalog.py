"""Catalog jobs: reading the catalog's free-text price and running time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.parsing import parse_amount, runtime_minutes
from sparkprep.operators.dependencies import minimal_dependencies
from sparkprep.plans.cleanse import PRICE_REVIEW_THRESHOLD
from sparkprep.sources.tables import read_table

_PRICE_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace(replace(Price, '$', ''), '^\\s+|\\s+$', '', 'g'), "
    "'[0-9]+(\\.[0-9]+)?') THEN CAST(regexp_replace(replace(Price, '$', ''), '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)

CATALOG_PRICE_AMOUNTS_SQL = f"SELECT Book_ID, Price, {_PRICE_SQL} AS price_usd FROM audiobooks"
CATALOG_PRICE_PARSE_FAILURES_SQL = f"SELECT Book_ID, Price FROM audiobooks WHERE Price IS NOT NULL AND ({_PRICE_SQL}) IS NULL"


def catalog_price_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Each book's dollar price text and its amount (NULL for ``Free``, ``1,204.95`` and the like)."""
    books = read_table(spark, folder, "audiobooks")
    return books.select("Book_ID", "Price", parse_amount(F.col("Price")).alias("price_usd"))


def catalog_price_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Books whose price text is present but not a plain dollar amount."""
    books = read_table(spark, folder, "audiobooks")
    return books.where(F.col("Price").isNotNull() & parse_amount(F.col("Price")).isNull()).select("Book_ID", "Price")


_RUNTIME_RE = "(?i)^(?:([0-9]+) +hrs?(?: +and)?(?: +([0-9]+) +mins?)?|(?:and +)?([0-9]+) +mins?)$"
CATALOG_RUNTIME_MINUTES_SQL = f"""
WITH m AS (
  SELECT Book_ID, Audio_Runtime,
         regexp_extract(Audio_Runtime, '{_RUNTIME_RE}', 1) AS h,
         regexp_extract(Audio_Runtime, '{_RUNTIME_RE}', 2) || regexp_extract(Audio_Runtime, '{_RUNTIME_RE}', 3) AS mi,
         regexp_matches(Audio_Runtime, '{_RUNTIME_RE}') AS ok
  FROM audiobooks)
SELECT Book_ID, Audio_Runtime,
       CASE WHEN ok
            THEN 60 * coalesce(TRY_CAST(nullif(h, '') AS BIGINT), 0) + coalesce(TRY_CAST(nullif(mi, '') AS BIGINT), 0)
       END AS minutes
FROM m
"""


def catalog_runtime_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Each book's running time in minutes, from text such as ``11 hrs and 5 mins``."""
    books = read_table(spark, folder, "audiobooks")
    return books.select("Book_ID", "Audio_Runtime", runtime_minutes(F.col("Audio_Runtime")).alias("minutes"))


GROUPED_AMOUNT = r"([0-9]+|[0-9]{1,3}(,[0-9]{3})+)([.][0-9]+)?"
_LIST_PRICE_SQL = r"regexp_replace(replace(Price, '$', ''), '^\s+|\s+$', '', 'g')"

OUTLIER_BOOK_REVIEW_SQL = f"""
WITH sold AS (
  SELECT book_id, max(price) FILTER (WHERE NOT isnan(price)) AS highest_price FROM purchase_dump GROUP BY book_id),
listed AS (
  SELECT Book_ID, Book_Title, Audio_Runtime,
         CASE WHEN regexp_full_match({_LIST_PRICE_SQL}, '{GROUPED_AMOUNT}')
              THEN CAST(replace({_LIST_PRICE_SQL}, ',', '') AS DOUBLE) END AS list_price
  FROM audiobooks)
SELECT s.book_id, Book_Title, Audio_Runtime, list_price, highest_price, highest_price / nullif(list_price, 0) AS price_ratio
FROM sold s LEFT JOIN listed l ON l.Book_ID = s.book_id
WHERE s.highest_price > 80
"""


def outlier_book_review(spark: SparkSession, folder: str) -> DataFrame:
    """Books sold for more than 80 dollars beside their catalog entry, to tell dear books from wrong prices."""
    dump, books = read_table(spark, folder, "purchase_dump"), read_table(spark, folder, "audiobooks")
    paid = dump.where(F.col("price").isNotNull() & ~F.isnan("price"))
    sold = paid.groupBy("book_id").agg(F.max("price").alias("highest_price")).where(F.col("highest_price") > PRICE_REVIEW_THRESHOLD)
    text = F.regexp_replace(F.replace("Price", F.lit("$")), r"^\s+|\s+$", "")
    amount = F.when(text.rlike(f"^(?:{GROUPED_AMOUNT})$"), F.replace(text, F.lit(",")).try_cast("double"))
    listed = books.select("Book_ID", "Book_Title", "Audio_Runtime", amount.alias("list_price"))
    return sold.join(listed, sold["book_id"] == listed["Book_ID"], "left").select(
        sold["book_id"], "Book_Title", "Audio_Runtime", "list_price", "highest_price",
        F.try_divide("highest_price", "list_price").alias("price_ratio"),
    )


NARRATOR_CATALOG_SUMMARY_SQL = f"""
WITH sold AS (SELECT book_id, count(DISTINCT txn_id) AS purchases FROM purchases GROUP BY book_id)
SELECT a.Book_Narrator, count(*) AS books, CAST(sum(m.minutes) AS BIGINT) AS total_minutes,
       CAST(coalesce(sum(s.purchases), 0) AS BIGINT) AS purchases
FROM audiobooks a LEFT JOIN ({CATALOG_RUNTIME_MINUTES_SQL}) m ON m.Book_ID = a.Book_ID LEFT JOIN sold s ON s.book_id = a.Book_ID
WHERE a.Book_Narrator IS NOT NULL GROUP BY a.Book_Narrator
"""


def narrator_catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Books, total running minutes and purchases per narrator.

    Purchases are counted per book before the join, so a best seller sends few rows to it.
    """
    books, purchases = read_table(spark, folder, "audiobooks"), read_table(spark, folder, "purchases")
    sold = purchases.select("book_id", "txn_id").distinct().groupBy("book_id").agg(F.count("txn_id").alias("sold"))
    narrated = books.where(F.col("Book_Narrator").isNotNull()).select(
        "Book_ID", "Book_Narrator", runtime_minutes(F.col("Audio_Runtime")).cast("long").alias("minutes")
    )
    return narrated.join(sold, narrated["Book_ID"] == sold["book_id"], "left").groupBy("Book_Narrator").agg(
        F.count(F.lit(1)).alias("books"),
        F.sum("minutes").alias("total_minutes"),
        F.coalesce(F.sum("sold"), F.lit(0)).cast("long").alias("purchases"),
    )


def catalog_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest sets of catalog columns that determine each other column."""
    found = minimal_dependencies(read_table(spark, folder, "audiobooks"))
    rows = [(", ".join(names), dependent) for names, dependent in found]
    return spark.createDataFrame(rows, "determinant string, dependent string")

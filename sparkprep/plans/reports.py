"""Reports over purchases and their enrichment: revenue, top books, data audits.

Aggregations group on low-cardinality keys whose rows are heavily skewed (a
best-selling book, a dominant country).  Spark combines them partially in
every task before the shuffle, so a hot key sends one partial row per task,
not its rows.  Anti-joins and reconciliations pre-aggregate to distinct keys
before they shuffle.  The revenue reports take the rows of
``sparkprep.plans.enrich.enrich_sales_counts``, each of which stands for ``purchases`` purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.functions.parsing import parse_date, timestamp_text


def _purchases() -> Column:
    return F.sum("purchases").alias("purchases")


def _revenue(price: str, name: str) -> Column:
    return F.sum(F.col(price) * F.col("purchases")).alias(name)


def daily_revenue(sales: DataFrame) -> DataFrame:
    """``(day, country, purchases, usd_revenue, thb_revenue)`` per calendar day and buyer country.

    ``purchases`` counts rows (repeated deliveries included); revenues sum
    the non-NULL prices and are NULL for a group without any.
    """
    return sales.groupBy("day", "country").agg(_purchases(), _revenue("Price", "usd_revenue"), _revenue("THBPrice", "thb_revenue"))


def top_books(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` catalog books with the most baht revenue: ``(rank, Book_ID, Book_Title, purchases, thb_revenue)``.

    Ranked by revenue descending (NULL last), ties by smaller ``Book_ID``.
    The per-book totals are shuffled once; the ranking keeps the top ``k`` per
    partition before one small final merge.
    """
    per_book = (
        sales.where(F.col("Book_ID").isNotNull())
        .groupBy("Book_ID")
        .agg(F.any_value("Book_Title").alias("Book_Title"), _purchases(), _revenue("THBPrice", "thb_revenue"))
    )
    order = [F.col("thb_revenue").desc_nulls_last(), F.col("Book_ID").asc()]
    top = per_book.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "Book_ID", "Book_Title", "purchases", "thb_revenue")


def country_activity(purchases: DataFrame) -> DataFrame:
    """Per buyer country: distinct purchases, distinct buyers, first and last purchase time."""
    return purchases.groupBy("country").agg(
        F.count_distinct("txn_id").alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        F.min("timestamp").alias("first_purchase"),
        F.max("timestamp").alias("last_purchase"),
    )


def late_rows(purchases: DataFrame, min_lateness_seconds: int = 86_400) -> DataFrame:
    """Purchases that reached the table at least ``min_lateness_seconds`` after they happened.

    One row per purchase id, with ``lateness_seconds`` rounded down.
    """
    # timestamp_diff on wall-clock timestamps ignores the session zone (no daylight-saving jumps).
    lateness = F.timestamp_diff("SECOND", F.col("timestamp"), F.col("inserted_at"))
    late = purchases.select("txn_id", "timestamp", "inserted_at", lateness.cast("bigint").alias("lateness_seconds"))
    return late.where(F.col("lateness_seconds") >= min_lateness_seconds).dropDuplicates(["txn_id"])


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """``(key, copies)`` for every key held by more than one row."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def missing_lookup_keys(df: DataFrame, key: str, dim: DataFrame, dim_key: str, count_name: str) -> DataFrame:
    """Non-NULL ``key`` values of ``df`` absent from ``dim[dim_key]``, with how many rows hold each.

    Rows are counted per key first (partially, before the shuffle), so the
    anti-join sees one row per key however skewed the keys are.
    """
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    known = dim.select(F.col(dim_key).alias(key)).where(F.col(key).isNotNull())
    return per_key.join(known, key, "left_anti")


def days_without_rate(purchases: DataFrame, rates: DataFrame) -> DataFrame:
    """Calendar days with purchases but no usable rate: ``(day, purchase_rows, has_rate_row)``.

    ``has_rate_row`` is true when the day has a rate row whose value is NULL,
    false when it has none.
    """
    per_day = purchases.groupBy(F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("purchase_rows"))
    rate_days = (
        rates.select(parse_date(F.col("date")).alias("day"), "conversion_rate")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.max(F.col("conversion_rate").isNotNull()).alias("usable"))
    )
    joined = per_day.join(rate_days, "day", "left")
    return joined.where(~F.coalesce(F.col("usable"), F.lit(False))).select(
        "day", "purchase_rows", F.col("usable").isNotNull().alias("has_rate_row")
    )


def rows_missing_from(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` equal to no row of ``right`` (NULL equals NULL).

    ``EXCEPT DISTINCT``, planned by Spark as a null-safe anti-join of the
    deduplicated left side.  The right side is deduplicated first too, so
    repeated copies collapse in each task before the shuffle instead of all
    landing in one partition.
    """
    return left.subtract(right.distinct())


def purchase_rows_as_text(purchases: DataFrame) -> DataFrame:
    """Purchases as the extract writes them: ``timestamp`` as text, ``user_id``, ``book_id``, ``country``."""
    return purchases.select(timestamp_text("timestamp").alias("timestamp"), "user_id", "book_id", "country")


def category_revenue(sales: DataFrame, *, separator: str = ",") -> DataFrame:
    """``(category, purchases, usd_revenue, thb_revenue)`` per catalog category.

    A book's ``Categories`` text lists up to three categories; each purchase
    counts once in each category of its book (names trimmed of surrounding
    spaces).  Purchases of unknown books have no category and are left out.
    """
    exploded = sales.where(F.col("Categories").isNotNull()).select(
        F.explode(F.array_distinct(F.transform(F.split("Categories", separator), lambda c: F.trim(c)))).alias("category"),
        "Price",
        "THBPrice",
        "purchases",
    )
    return exploded.where(F.col("category") != "").groupBy("category").agg(_purchases(), _revenue("Price", "usd_revenue"), _revenue("THBPrice", "thb_revenue"))


def arrival_delays(purchases: DataFrame, *, late_after_seconds: int = 86_400, accuracy: int = 10_000) -> DataFrame:
    """Per arrival day: rows, late rows and how late purchases arrive.

    ``delay`` is the whole seconds from ``timestamp`` to ``inserted_at``.
    Returns ``(arrival_day, rows, late_rows, p50_delay, p99_delay,
    max_delay)``; the percentiles are approximate (rank error
    ``1 / accuracy``) and computed per day in one bounded-memory pass.  The
    maximum delay over all days is the smallest watermark that would still
    count every purchase in its own day.
    """
    delay = F.timestamp_diff("SECOND", F.col("timestamp"), F.col("inserted_at"))
    rows = purchases.select(F.to_date("inserted_at").alias("arrival_day"), delay.alias("delay"))
    return rows.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") >= late_after_seconds).alias("late_rows"),
        F.percentile_approx("delay", 0.5, accuracy).alias("p50_delay"),
        F.percentile_approx("delay", 0.99, accuracy).alias("p99_delay"),
        F.max("delay").alias("max_delay"),
    )


def repeat_buyers(purchases: DataFrame) -> DataFrame:
    """Per buyer country and month: buyers, repeat buyers and their share.

    A buyer is a non-NULL ``user_id``; a repeat buyer made more than one
    distinct purchase (``txn_id``) in that country and month.  ``month`` is the
    first day of the purchase's calendar month.  Purchases are first counted
    per (country, month, buyer), combined partially before the shuffle, so a
    heavy buyer is one row however often they buy.
    """
    month = F.trunc(F.to_date("timestamp"), "month").alias("month")
    per_buyer = (
        purchases.where(F.col("user_id").isNotNull())
        .groupBy("country", month, "user_id")
        .agg(F.count_distinct("txn_id").alias("purchases"))
    )
    return per_buyer.groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("purchases") > 1).alias("repeat_buyers"),
    ).withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers"))

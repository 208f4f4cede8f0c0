"""The enrichment job: each purchase with its catalog details, the day's rate and the price in baht.

The job is one lazy plan (catalog lookup, exact-day rate lookup, price parse,
currency conversion) with no staging in between, so Spark pipelines the scan,
both joins and the projections in one stage when the lookups are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.parsing import parse_amount
from sparkprep.operators.joins import ROWS_PER_BUCKET, convert_currency, join_by_day, lookup


def catalog_purchases(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every purchase joined to its catalog row, as the staging extract holds it.

    A left join on ``book_id = Book_ID``: a NULL or unknown book keeps its row
    with NULL catalog columns.  The purchase columns come first, then every
    catalog column except ``Book_ID``; nothing is parsed or trimmed.
    """
    # Drop by a name no other column shares: dropping "Book_ID" would also drop "book_id".
    keyed = purchases.withColumn("__book_key", F.col("book_id"))
    right = catalog.withColumnRenamed("Book_ID", "__catalog_book_id")
    return lookup(keyed, right, "__book_key", "__catalog_book_id").drop("__catalog_book_id")


def price_in_baht(
    sales: DataFrame,
    rates: DataFrame,
    *,
    price_col: str = "Price",
    ts_col: str = "timestamp",
    rate_col: str = "conversion_rate",
    out_col: str = "THBPrice",
    parse_price: bool = True,
) -> DataFrame:
    """Parse the dollar price (unless already parsed), attach the exact-day rate, convert to baht."""
    with_rate = join_by_day(sales, rates, ts_col, "date", [rate_col])
    priced = with_rate.withColumn(price_col, parse_amount(F.col(price_col))) if parse_price else with_rate
    return convert_currency(priced, price_col, rate_col, out_col)


def priced_purchases(purchases: DataFrame, catalog: DataFrame, *, rows_per_bucket: int | None = ROWS_PER_BUCKET) -> DataFrame:
    """Purchases with catalog details and the dollar price as a number, before any rate is attached.

    The price text is parsed on the catalog side, once per book rather than
    once per purchase.  See ``lookup`` for ``rows_per_bucket``.
    """
    priced_catalog = catalog.withColumn("Price", parse_amount(F.col("Price")))
    return lookup(purchases, priced_catalog, "book_id", "Book_ID", rows_per_bucket=rows_per_bucket)


def enrich_purchases(
    purchases: DataFrame,
    catalog: DataFrame,
    rates: DataFrame,
    *,
    rows_per_bucket: int | None = ROWS_PER_BUCKET,
) -> DataFrame:
    """Purchases with catalog details, the day's USD to THB rate and the price in baht.

    One row per purchase row, repeated deliveries included.  ``book_id`` is
    replaced by the catalog's ``Book_ID`` (NULL when unmatched); ``Price``
    becomes a ``double`` (NULL when it is not a plain amount);
    ``conversion_rate`` is the rate of the purchase's calendar day or NULL;
    ``THBPrice = Price * conversion_rate``.  See ``lookup`` for ``rows_per_bucket``.
    """
    return price_in_baht(priced_purchases(purchases, catalog, rows_per_bucket=rows_per_bucket), rates, parse_price=False)


def enrich_sales_counts(purchases: DataFrame, catalog: DataFrame, rates: DataFrame, *by: str) -> DataFrame:
    """How often each book sold per day and value of ``by``, with catalog details and prices.

    For reports: ``purchases`` rows are counted before the catalog join, so that it sees one row per book, day
    and value of ``by``.  Columns are those of ``enrich_purchases`` for one such row, with ``day`` as
    the time and the count in ``purchases``.
    """
    counted = purchases.groupBy("book_id", F.to_date("timestamp").alias("day"), *by).agg(F.count(F.lit(1)).alias("purchases"))
    priced_catalog = catalog.withColumn("Price", parse_amount(F.col("Price")))
    with_book = lookup(counted, priced_catalog, "book_id", "Book_ID", rows_per_bucket=None)
    return price_in_baht(with_book, rates, ts_col="day", parse_price=False)


def enrich_staged(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """The merge step on a staging extract of ``catalog_purchases`` rows.

    ``Book_ID`` is rebuilt from ``book_id`` when catalog details were found
    (the title is never NULL in the catalog), and ``book_id`` is dropped.
    """
    catalog_cols = [c for c in staged.columns if c.startswith("Book_") or c in (
        "Audio_Runtime", "Audiobook_Type", "Categories", "Rating", "Total_No__of_Ratings", "Price")]
    fact_cols = [c for c in staged.columns if c not in catalog_cols and c != "book_id"]
    book_id = F.when(F.col("Book_Title").isNotNull(), F.col("book_id")).alias("Book_ID")
    shaped = staged.select(*fact_cols, book_id, *catalog_cols)
    return price_in_baht(shaped, rates)

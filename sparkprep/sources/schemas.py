"""Declared schemas of the store's tables and of the enriched output.

Jobs read with these schemas instead of inferring, so a changed source fails
loudly and CSV text such as ``00000000`` stays text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


CATALOG = _schema(
    ("Book_ID", LongType()),
    ("Book_Title", StringType()),
    ("Book_Subtitle", StringType()),
    ("Book_Author", StringType()),
    ("Book_Narrator", StringType()),
    ("Audio_Runtime", StringType()),
    ("Audiobook_Type", StringType()),
    ("Categories", StringType()),
    ("Rating", StringType()),
    ("Total_No__of_Ratings", LongType()),
    ("Price", StringType()),
)

PURCHASES = _schema(
    ("txn_id", LongType()),
    ("timestamp", TimestampNTZType()),
    ("user_id", StringType()),
    ("book_id", LongType()),
    ("country", StringType()),
    ("inserted_at", TimestampNTZType()),
)

PURCHASE_DUMP = _schema(
    ("timestamp", StringType()),
    ("user_id", StringType()),
    ("book_id", LongType()),
    ("country", StringType()),
    ("price", DoubleType()),
)

CLEANED_DUMP = _schema(
    ("timestamp", TimestampNTZType()),
    ("user_id", StringType()),
    ("book_id", LongType()),
    ("country", StringType()),
    ("price", DoubleType()),
)

DAILY_RATES = _schema(
    ("date", StringType()),
    ("conversion_rate", DoubleType()),
)

RATE_PAYLOADS = _schema(
    ("fetch_id", LongType()),
    ("url", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

VALUE_FIXES = _schema(
    ("column_name", StringType()),
    ("wrong_value", StringType()),
    ("right_value", StringType()),
)

# Purchases joined to their catalog rows, before any parsing (the staging extract).
CATALOG_PURCHASES = StructType(
    list(PURCHASES.fields) + [f for f in CATALOG.fields if f.name != "Book_ID"]
)

# One purchase with catalog details, the day's rate and the price in baht.
ENRICHED = StructType(
    [f for f in PURCHASES.fields if f.name != "book_id"]
    + [f if f.name != "Price" else StructField("Price", DoubleType(), True) for f in CATALOG.fields]
    + [StructField("conversion_rate", DoubleType(), True), StructField("THBPrice", DoubleType(), True)]
)

TABLES = {
    "audiobooks": CATALOG,
    "purchases": PURCHASES,
    "purchase_dump": PURCHASE_DUMP,
    "daily_rates": DAILY_RATES,
    "rate_payloads": RATE_PAYLOADS,
    "value_fixes": VALUE_FIXES,
}

"""Keeping the stored rate list, and the baht prices made from it, up to date.

The rate service revises days after the fact.  ``refresh_daily_rates`` brings the stored list up to
date; ``reprice_revised_days`` then corrects the warehouse rows of the days that changed and leaves all
other days' files as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.parsing import parse_date
from sparkprep.operators.joins import join_by_day
from sparkprep.sinks.tables import merge_by_key, publish_table
from sparkprep.sources.http import fetch_urls
from sparkprep.sources.rates import failure_reasons, latest_daily_rates, rate_history


def refresh_daily_rates(addresses: DataFrame, table: str, root: str, *, timeout: float = 10.0) -> DataFrame:
    """Fetch every address, and merge the rates of all answers into the rate list ``table``.

    ``addresses`` has a ``url``; its columns ``fetch_id`` and ``fetched_at``, if any, stand for the
    fetch's own.  A day takes the number of the latest fetch that has one, else keeps what is stored.  Days are never
    removed or filled from another, and a failed fetch changes nothing.  Repeating a run gives the same list.

    Responses and the unusable ones are kept under ``root``.  Returns the latter with their reasons.
    """
    spark, run = addresses.sparkSession, f"{root.rstrip('/')}/fetches/run-{uuid.uuid4().hex[:12]}"
    known = [name for name in ("fetch_id", "fetched_at") if name in addresses.columns]
    fetch_urls(addresses, keep=known, timeout=timeout).write.parquet(f"{run}/responses")
    responses = spark.read.parquet(f"{run}/responses")
    failure_reasons(responses).write.parquet(f"{run}/failures")
    merge_by_key(latest_daily_rates(responses), table, "date", root)
    return spark.read.parquet(f"{run}/failures")


def revised_days(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Days for which ``current`` has a rate that ``stored`` lacks or has otherwise: ``day``, ``old_rate``, ``new_rate``."""
    before = stored.select("date", F.col("conversion_rate").alias("old_rate"))
    both = current.select("date", F.col("conversion_rate").alias("new_rate")).join(before, "date", "left")
    changed = F.col("new_rate").isNotNull() & ~F.col("new_rate").eqNullSafe(F.col("old_rate"))
    return both.where(changed).select(parse_date(F.col("date")).alias("day"), "old_rate", "new_rate").where("day IS NOT NULL")


def create_daily_table(sales: DataFrame, table: str, root: str, *, ts_col: str = "timestamp") -> None:
    """Create ``table`` from enriched sales, with one partition per calendar day of ``ts_col``, its column ``day``.

    Rows are brought together by day first, so that a day has few files; a day too large for
    one task is written by several.
    """
    spark, folder = sales.sparkSession, f"{root.rstrip('/')}/daily-{uuid.uuid4().hex[:12]}"
    by_day = sales.withColumn("day", F.to_date(ts_col)).hint("rebalance", F.col("day"))
    by_day.write.partitionBy("day").parquet(folder)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sales.schema)
    spark.sql(f"CREATE TABLE {table} ({columns}, day date) USING parquet PARTITIONED BY (day) LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def reprice_revised_days(table: str, rates_table: str, current: DataFrame, root: str) -> DataFrame:
    """Correct ``table`` (see ``create_daily_table``) for the days whose rate changed, and report them.

    ``rates_table`` holds the rates that ``table`` was priced with, ``current`` those of now.  Only partitions of revised days
    are read and written.  Each goes to a new folder, and one catalog change per day then replaces the old one, so
    readers see a day with its old or its new prices.  ``current`` is stored in ``rates_table`` last.  So a stopped run is
    repeated in full by the next one, and after a complete run no day counts as revised.

    Returns ``day``, ``old_rate``, ``new_rate``, ``purchases``, ``old_thb_revenue`` and ``new_thb_revenue`` of every revised
    day with rows.
    """
    spark, run = current.sparkSession, f"{root.rstrip('/')}/repriced-{uuid.uuid4().hex[:12]}"
    current.write.parquet(f"{run}/rates")
    current = spark.read.parquet(f"{run}/rates")
    revised_days(spark.table(rates_table), current).write.parquet(f"{run}/revised")
    revised = spark.read.parquet(f"{run}/revised")  # one short row per calendar day
    sales = spark.table(table).where(F.col("day").isin([r["day"] for r in revised.select("day").collect()]))
    sales = sales.join(F.broadcast(revised), "day")
    new_price = F.col("Price") * F.col("new_rate")
    sales.groupBy("day", "old_rate", "new_rate").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("THBPrice").alias("old_thb_revenue"),
        F.sum(new_price).alias("new_thb_revenue"),
    ).write.parquet(f"{run}/report")
    report = spark.read.parquet(f"{run}/report")

    repriced = sales.withColumns({"conversion_rate": F.col("new_rate"), "THBPrice": new_price}).drop("old_rate", "new_rate")
    repriced.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(f"{run}/sales")
    for row in report.select("day").collect():
        spark.sql(f"ALTER TABLE {table} PARTITION (day = '{row['day']}') SET LOCATION '{run}/sales/day={row['day']}'")
    publish_table(current, rates_table, root)
    return report


def rates_known_at_arrival(purchases: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each purchase with its day's rate as known when it arrived, and as known now.

    Columns: ``txn_id``, ``timestamp``, ``inserted_at``; ``known_fetch_id`` and ``known_rate``, from the latest fetch up to ``inserted_at``
    that has the day; ``latest_rate``.  One row per purchase, repeated deliveries left out.

    A day's few fetches travel as one array to the purchases of that day, which pick their own.  So this as-of join is an
    ordinary join by day.
    """
    once = purchases.select("txn_id", "timestamp", "inserted_at").dropDuplicates(["txn_id"])
    dated = join_by_day(once, rate_history(payloads), "timestamp", "date", ["history"])
    known = F.try_element_at(F.filter("history", lambda fetch: fetch["fetched_at"] <= F.col("inserted_at")), F.lit(-1))
    return dated.select(
        "txn_id", "timestamp", "inserted_at",
        known["fetch_id"].alias("known_fetch_id"),
        known["rate"].alias("known_rate"),
        F.try_element_at("history", F.lit(-1))["rate"].alias("latest_rate"),
    )

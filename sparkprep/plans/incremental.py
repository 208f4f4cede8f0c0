"""The incremental warehouse load: add what has arrived since the last run, and correct rows priced at rates since revised."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.parsing import wall_clock
from sparkprep.plans.enrich import enrich_purchases
from sparkprep.plans.extract import store_mark, stored_mark
from sparkprep.plans.rates import revised_days
from sparkprep.sources.rates import latest_daily_rates

RUN_SCHEMA = "run_day date, added long, repriced long, purchases long, unpriced long, thb_revenue double"


def load_due_months(purchases: DataFrame, catalog: DataFrame, payloads: DataFrame, table: str, root: str, until: dt.datetime) -> DataFrame:
    """Run ``load_arrivals`` for every first of a month after the last run, up to ``until``; one row per run.

    Without an earlier run it starts with the first of a month after the earliest arrival.
    """
    spark = purchases.sparkSession
    last = stored_mark(spark, f"{root.rstrip('/')}/marks") or purchases.agg(F.min("inserted_at")).first()[0]
    due = month_starts(last, until) if last else []
    return spark.createDataFrame([load_arrivals(purchases, catalog, payloads, table, root, at) for at in due], RUN_SCHEMA)


def month_starts(after: dt.datetime, until: dt.datetime) -> Iterator[dt.datetime]:
    """Midnight of every first of a month after ``after``, up to ``until``."""
    year, month = after.year, after.month
    while True:
        year, month = year + month // 12, month % 12 + 1
        start = dt.datetime(year, month, 1)
        if start > until:
            return
        yield start


def load_arrivals(purchases: DataFrame, catalog: DataFrame, payloads: DataFrame, table: str, root: str, at: dt.datetime) -> tuple:
    """Bring the warehouse ``table`` from the last run's state to that of the time ``at``; create it if absent.

    The table holds each purchase that arrived before ``at`` once, enriched with the rates that the service's answers (``payloads``)
    gave before ``at``.  It has one partition per run (``load``) and month of purchase, so that new purchases, late ones included, only add
    partitions.  Earlier partitions are read for their purchase ids, and rewritten, without a shuffle, only where a rate was revised or a
    purchase has arrived again.  Each goes to a new folder, and a catalog change then replaces the old one.  The time ``at`` is stored under
    ``root`` last, so a stopped run is repeated in full, which leaves no purchase twice.

    Returns the day of ``at``, purchases added, earlier ones repriced, and of all purchases their number, those without a price in baht,
    and the baht revenue (None without any).
    """
    spark, run, marks = purchases.sparkSession, f"{root.rstrip('/')}/load-{uuid.uuid4().hex[:12]}", f"{root.rstrip('/')}/marks"
    load, previous = f"{at:%Y%m%dT%H%M%S%f}", stored_mark(spark, marks)
    before = lambda rows, column, time: rows.where(F.col(column) < wall_clock(time))
    arrived = before(purchases, "inserted_at", at)
    known = payloads.limit(0)
    if previous is not None:
        arrived, known = arrived.where(F.col("inserted_at") >= wall_clock(previous)), before(payloads, "fetched_at", previous)

    def saved(rows: DataFrame, name: str, *partitions: str) -> DataFrame:
        rows.write.partitionBy(*partitions).parquet(f"{run}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{run}/{name}")

    rates = saved(latest_daily_rates(before(payloads, "fetched_at", at)), "rates")
    revised = saved(revised_days(latest_daily_rates(known), rates).select("day", "new_rate"), "revised")
    month = F.to_date(F.trunc("timestamp", "month"))
    arrived = saved(arrived.dropDuplicates(["txn_id"]), "arrived")
    new = saved(enrich_purchases(arrived, catalog, rates).withColumn("month", month), "new", "month")
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}, load string) USING parquet PARTITIONED BY (load, month) LOCATION '{run}/table'")

    new_months = [row["month"] for row in new.select("month").distinct().collect()]  # calendar months
    months = {*new_months, *(row["month"] for row in revised.select(F.to_date(F.trunc("day", "month")).alias("month")).distinct().collect())}
    folders = {(load, day): f"{run}/new/month={day}" for day in new_months}
    stored = spark.table(table).where((F.col("load") != load) & F.col("month").isin(list(months)))
    again = saved(stored.select("txn_id", "load", "month").join(arrived.select("txn_id"), "txn_id", "left_semi"), "again")
    changed = {(row["load"], row["month"]) for row in again.select("load", "month").distinct().collect()}
    kept = stored.join(again.select("txn_id"), "txn_id", "left_anti") if changed else stored
    kept = kept.join(F.broadcast(revised), F.to_date("timestamp") == F.col("day"), "left")  # one short row per calendar day
    is_repriced = F.col("new_rate").isNotNull() & ~F.col("new_rate").eqNullSafe(F.col("conversion_rate"))
    repriced = {(row["load"], row["month"]): row["count"] for row in kept.where(is_repriced).groupBy("load", "month").count().collect()}
    rate = F.coalesce("new_rate", "conversion_rate")
    corrected = kept.withColumns({"conversion_rate": rate, "THBPrice": F.col("Price") * rate}).drop("new_rate", "day")
    for part in sorted(changed | repriced.keys()):
        folders[part] = f"{run}/corrected/{part[0]}/{part[1]}"
        rows = corrected.where((F.col("load") == part[0]) & (F.col("month") == part[1]))
        rows.drop("load", "month").write.parquet(folders[part])

    existing = {row["partition"] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for (name, day), folder in folders.items():
        part = f"PARTITION (load = '{name}', month = '{day}')"
        change = f"{part} SET LOCATION" if f"load={name}/month={day}" in existing else f"ADD {part} LOCATION"
        spark.sql(f"ALTER TABLE {table} {change} '{folder}'")
    spark.catalog.refreshTable(table)
    count = F.count(F.lit(1))
    totals = spark.table(table).agg(count, F.count_if(F.col("THBPrice").isNull()), F.sum("THBPrice")).first()
    store_mark(spark, marks, at, previous, run)
    return (at.date(), arrived.count(), sum(repriced.values()), *totals)

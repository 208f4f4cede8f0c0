"""Streaming jobs over a landing folder: restarts, late rows and the compacted revenue table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkprep.plans.enrich import enrich_purchases, enrich_sales_counts
from sparkprep.plans.reports import daily_revenue
from sparkprep.session import run_database, run_folder
from sparkprep.sources.tables import read_table
from sparkprep.streaming import PurchasesDropped, await_counted, daily_revenue_stream, dedupe_stream, enrich_stream, publish_daily_revenue


def same_rows(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_revenue_stream_counts_late_rows_across_restarts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    purchases, catalog, rates = (read_table(spark, folder, n) for n in ("purchases", "audiobooks", "daily_rates"))
    base = run_folder(spark, "test")
    landing, output, checkpoint = f"{base}/landing", f"{base}/out", f"{base}/ck"
    split = F.lit("2021-01-01 00:00:00").cast("timestamp_ntz")
    for wave in (purchases.where(F.col("inserted_at") < split), purchases.where(F.col("inserted_at") >= split)):
        wave.repartition(4).write.mode("append").parquet(landing)
        await_counted(daily_revenue_stream(spark, landing, catalog, rates, output, checkpoint))
    table = f"`{run_database(spark, 'test')}`.`daily_revenue`"
    publish_daily_revenue(spark, output, table, base)
    batch = daily_revenue(enrich_sales_counts(purchases, catalog, rates, "country"))
    to_cents = {c: F.round(c, 2) for c in ("usd_revenue", "thb_revenue")}  # sums in another order differ in the last bits
    assert same_rows(spark.table(table).withColumns(to_cents), batch.withColumns(to_cents))


def test_revenue_stream_fails_when_purchases_come_too_late(spark, data_root):
    folder = f"{data_root}/sf0.001"
    purchases, catalog, rates = (read_table(spark, folder, n) for n in ("purchases", "audiobooks", "daily_rates"))
    base = run_folder(spark, "test")
    split = F.lit("2021-01-01 00:00:00").cast("timestamp_ntz")

    def run(wave):
        wave.write.mode("append").parquet(f"{base}/landing")
        await_counted(daily_revenue_stream(spark, f"{base}/landing", catalog, rates, f"{base}/out", f"{base}/ck"))

    run(purchases.where(F.col("inserted_at") >= split))
    with pytest.raises(PurchasesDropped):
        run(purchases.where(F.col("inserted_at") < split))


def test_enrich_stream_restart_neither_loses_nor_repeats(spark, data_root):
    folder = f"{data_root}/sf0.001"
    purchases, catalog, rates = (read_table(spark, folder, n) for n in ("purchases", "audiobooks", "daily_rates"))
    base = run_folder(spark, "test")
    landing, output, checkpoint = f"{base}/landing", f"{base}/out", f"{base}/ck"
    halves = purchases.randomSplit([0.5, 0.5], seed=3)
    for half in halves:
        half.write.mode("append").parquet(landing)
        enrich_stream(spark, landing, catalog, rates, output, checkpoint).awaitTermination()
    # A run with nothing new landed adds nothing.
    enrich_stream(spark, landing, catalog, rates, output, checkpoint).awaitTermination()
    assert same_rows(spark.read.parquet(output), enrich_purchases(purchases, catalog, rates))


def test_dedupe_stream_passes_copies_once_across_restarts(spark, data_root):
    purchases = read_table(spark, f"{data_root}/odd", "purchases")
    base = run_folder(spark, "test")

    def run(wave):
        wave.write.mode("append").parquet(f"{base}/landing")
        await_counted(dedupe_stream(spark, f"{base}/landing", f"{base}/out", f"{base}/ck"))

    split = F.lit("2021-01-01 00:00:00").cast("timestamp_ntz")
    older = purchases.where(F.col("inserted_at") < split)
    last_day = older.where(F.col("inserted_at") >= split - F.expr("INTERVAL 20 HOURS"))
    run(older)
    run(last_day)  # delivered again after a restart
    run(purchases.where(F.col("inserted_at") >= split))
    assert same_rows(spark.read.parquet(f"{base}/out"), purchases.distinct())
    with pytest.raises(PurchasesDropped):
        run(older.limit(5))

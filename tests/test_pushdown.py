"""Filters and column selections reach the Parquet scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkprep.functions.parsing import wall_clock
from sparkprep.plans.reports import missing_lookup_keys
from sparkprep.queries.enrichment import enriched
from sparkprep.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_arrival_filter_is_pushed_to_the_scan(spark, data_root):
    import datetime as dt

    purchases = read_table(spark, f"{data_root}/sf0.001", "purchases")
    plan = plan_of(purchases.where(F.col("inserted_at") > wall_clock(dt.datetime(2021, 1, 1))))
    assert "PushedFilters: [IsNotNull(inserted_at), GreaterThan(inserted_at" in plan


def test_missing_catalog_reads_only_the_keys(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plan = plan_of(missing_lookup_keys(read_table(spark, folder, "purchases"), "book_id",
                                       read_table(spark, folder, "audiobooks"), "Book_ID", "purchase_rows"))
    assert "ReadSchema: struct<book_id:bigint>" in plan and "ReadSchema: struct<Book_ID:bigint>" in plan


def test_revenue_reads_only_what_it_needs(spark, data_root):
    plan = plan_of(enriched(spark, f"{data_root}/sf0.001").groupBy("country").agg(F.sum("THBPrice")))
    assert "ReadSchema: struct<timestamp:timestamp_ntz,book_id:bigint,country:string>" in plan
    assert "ReadSchema: struct<Book_ID:bigint,Price:string>" in plan

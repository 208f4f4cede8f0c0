"""Enrichment: key handling, exact-day rates, row counts and the shape of the plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sparkprep.operators.joins import join_by_day, lookup
from sparkprep.plans.enrich import enrich_purchases, enrich_sales_counts
from sparkprep.plans.reports import daily_revenue
from sparkprep.sources.schemas import CATALOG, DAILY_RATES, PURCHASES
from sparkprep.sources.tables import read_table

D = dt.datetime(2021, 5, 1, 23, 30, 0)
# Made-up purchases, catalog rows and rates covering unmatched keys and missing days.
PURCHASES_ROWS = [
    (1, D, "u1", 10, "Japan", D),
    (1, D, "u1", 10, "Japan", D),
    (2, D + dt.timedelta(days=1), "u2", 99, None, D),
    (3, D + dt.timedelta(days=2), None, None, "Canada", D),
]
CATALOG_ROWS = [(10, "T", None, "A", None, "1 hrs and 2 mins", None, "X", "5.0", 1, " $1,204.95 "),
                (11, "U", None, "B", None, None, None, "Y", "4.0", 2, "$9.99")]
RATE_ROWS = [("2021-05-01", 31.0), ("2021-05-02", None), ("2021-5-3", 33.0)]


def frames(spark):
    return (spark.createDataFrame(PURCHASES_ROWS, PURCHASES), spark.createDataFrame(CATALOG_ROWS, CATALOG),
            spark.createDataFrame(RATE_ROWS, DAILY_RATES))


def test_lookup_keeps_right_key_with_case_clash(spark):
    p, c, _ = frames(spark)
    out = lookup(p, c, "book_id", "Book_ID")
    assert "book_id" not in out.columns and out.columns.count("Book_ID") == 1
    assert out.count() == 4
    assert sorted(r.Book_ID or 0 for r in out.collect()) == [0, 0, 10, 10]


def test_lookup_null_safe_matches_null_keys(spark):
    left = spark.createDataFrame([(None,), (1,)], "k long")
    right = spark.createDataFrame([(None, "n"), (1, "one")], "K2 long, v string")
    assert sorted(str(r.v) for r in lookup(left, right, "k", "K2", null_safe=True).collect()) == ["n", "one"]
    assert sorted(str(r.v) for r in lookup(left, right, "k", "K2").collect()) == ["None", "one"]


def test_rates_only_from_the_exact_day(spark):
    p, _, r = frames(spark)
    got = {row.txn_id: row.conversion_rate for row in join_by_day(p, r, "timestamp", "date", ["conversion_rate"]).collect()}
    assert got == {1: 31.0, 2: None, 3: None}


def test_enriched_rows_and_prices(spark):
    p, c, r = frames(spark)
    out = enrich_purchases(p, c, r)
    assert out.columns == ["txn_id", "timestamp", "user_id", "country", "inserted_at", "Book_ID", "Book_Title",
                           "Book_Subtitle", "Book_Author", "Book_Narrator", "Audio_Runtime", "Audiobook_Type",
                           "Categories", "Rating", "Total_No__of_Ratings", "Price", "conversion_rate", "THBPrice"]
    rows = out.collect()
    assert len(rows) == 4
    assert all(row.Price is None and row.THBPrice is None for row in rows)


def test_enrich_plan_stays_in_the_jvm_and_broadcasts_small_sides(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = enrich_purchases(read_table(spark, folder, "purchases"), read_table(spark, folder, "audiobooks"),
                           read_table(spark, folder, "daily_rates"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_revenue_counts_purchases_before_the_catalog_join(spark, data_root):
    tables = [read_table(spark, f"{data_root}/sf0.001", n) for n in ("purchases", "audiobooks", "daily_rates")]
    counts = enrich_sales_counts(*tables, "country")
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftOuter") < plan.index("Aggregate [book_id") and plan.count("Aggregate") == 1


def test_only_the_rates_are_broadcast_beyond_the_size_limit(spark, data_root):
    folder = f"{data_root}/sf0.001"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        out = enrich_purchases(read_table(spark, folder, "purchases"), read_table(spark, folder, "audiobooks"),
                               read_table(spark, folder, "daily_rates"))
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BroadcastHashJoin") == 1 and plan.count("SortMergeJoin") == 1
        assert out.count() == read_table(spark, folder, "purchases").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_day_is_wall_clock(spark):
    p, c, r = frames(spark)
    days = {row.day for row in daily_revenue(enrich_sales_counts(p, c, r, "country")).collect()}
    assert days == {dt.date(2021, 5, 1), dt.date(2021, 5, 2), dt.date(2021, 5, 3)}


def test_large_catalog_is_salted_for_hot_books(spark, data_root):
    folder = f"{data_root}/sf0.01"
    purchases = read_table(spark, folder, "purchases")
    catalog = read_table(spark, folder, "audiobooks")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        salted = lookup(purchases, catalog, "book_id", "Book_ID", rows_per_bucket=500)
        plan = salted._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "__bucket" in plan
        plain = purchases.join(catalog, purchases.book_id == catalog.Book_ID, "left").drop(purchases.book_id)
        assert salted.count() == plain.count() == purchases.count()
        assert salted.exceptAll(plain.select(*salted.columns)).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_crowded_and_null_keys_spread_over_partitions(spark):
    # A third of the rows has one key and a third has none.
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    facts = spark.range(30_000).select("id", key.alias("k"))
    names = spark.range(30_000).select(F.col("id").alias("key"), F.col("id").cast("string").alias("name"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = lookup(facts, names, "k", "key", rows_per_bucket=50)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 30_000 and max(sizes) < 2 * sum(sizes) / len(sizes)
        assert joined.where("name = '7'").count() == 10_001 and joined.where("name IS NULL").count() == 10_000
    finally:
        for name in settings:
            spark.conf.unset(name)

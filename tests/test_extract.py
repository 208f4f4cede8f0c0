"""Incremental extraction: consecutive runs return every row exactly once; approximate distinct counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sparkprep.plans.extract import incremental_extract, stored_mark
from sparkprep.queries.distributions import approx_distinct_users
from sparkprep.session import run_folder
from sparkprep.sources.tables import read_table


def test_consecutive_runs_cover_every_row_once(spark, data_root):
    purchases = read_table(spark, f"{data_root}/sf0.001", "purchases")
    state = run_folder(spark, "test")
    marks, extracts = f"{state}/marks", f"{state}/extracts"
    cut = dt.datetime(2021, 1, 1)
    first = incremental_extract(purchases.where(F.col("inserted_at") <= F.lit("2021-01-01 00:00:00").cast("timestamp_ntz")),
                                marks, extracts)
    assert stored_mark(spark, marks) == first.new_mark and first.new_mark <= cut
    second = incremental_extract(purchases, marks, extracts)
    third = incremental_extract(purchases, marks, extracts)
    counts = [spark.read.parquet(r.path).count() for r in (first, second, third)]
    assert sum(counts) == purchases.count() and counts[2] == 0
    assert third.new_mark == second.new_mark


def test_approx_distinct_users_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = read_table(spark, folder, "purchases").where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    estimate = approx_distinct_users(spark, folder).first().distinct_users
    assert abs(estimate - exact) <= 0.05 * exact


def test_arrival_delay_profile(spark, data_root):
    from sparkprep.queries.purchases import arrival_delay_profile

    folder = f"{data_root}/sf0.01"
    rows = arrival_delay_profile(spark, folder).collect()
    purchases = read_table(spark, folder, "purchases")
    assert sum(r.rows for r in rows) == purchases.count()
    late = purchases.where(F.timestamp_diff("SECOND", "timestamp", "inserted_at") >= 86400).count()
    assert sum(r.late_rows for r in rows) == late
    assert all(r.p50_delay <= r.p99_delay <= r.max_delay for r in rows)
    assert max(r.max_delay for r in rows) < 21 * 86400

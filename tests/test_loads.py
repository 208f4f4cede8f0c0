"""The nightly load, table ingestion and per-day backfill."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkprep.plans.enrich import catalog_purchases, enrich_purchases
from sparkprep.plans import load
from sparkprep.plans.load import backfill_by_day, enriched_from_stage
from sparkprep.queries import enrichment, loading
from sparkprep.session import run_database, run_folder
from sparkprep.sources.rates import latest_daily_rates
from sparkprep.sources.tables import read_table


def same_rows(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_nightly_load_uses_latest_fetched_rates(spark, data_root):
    folder = f"{data_root}/odd"
    got = loading.enrich_and_load(spark, folder)
    expected = enrich_purchases(read_table(spark, folder, "purchases"), read_table(spark, folder, "audiobooks"),
                                latest_daily_rates(read_table(spark, folder, "rate_payloads")))
    assert got.columns == expected.columns
    assert same_rows(got, expected)


def test_export_and_result_share_one_join(spark, data_root):
    out = enrichment.enrich_purchases(spark, f"{data_root}/sf0.001")
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert same_rows(out, enrichment.enriched(spark, f"{data_root}/sf0.001"))


def test_staging_extract_and_result_share_one_join(spark, data_root):
    out = loading.extract_catalog_purchases(spark, f"{data_root}/sf0.001")
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()
    purchases, catalog = (read_table(spark, f"{data_root}/sf0.001", n) for n in ("purchases", "audiobooks"))
    assert same_rows(out, catalog_purchases(purchases, catalog))


def test_stopped_load_goes_on_from_the_staged_join(spark, data_root):
    p, c, r = (read_table(spark, f"{data_root}/odd", n) for n in ("purchases", "audiobooks", "daily_rates"))
    staged, root = f"`{run_database(spark, 'test')}`.`priced`", run_folder(spark, "test")
    unreadable = p.withColumn("user_id", F.raise_error(F.lit("read")).cast("string"))
    with pytest.raises(Exception, match="read"):
        enriched_from_stage(unreadable, c, r, staged, root)
    assert not spark.catalog.tableExists(staged)
    enriched_from_stage(p, c, r, staged, root)
    again, expected = enriched_from_stage(unreadable, c, r, staged, root), enrich_purchases(p, c, r)
    assert again.columns == expected.columns and same_rows(again, expected)


def test_ingest_copies_every_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {r.table_name: r.row_count for r in loading.ingest_all_tables(spark, folder).collect()}
    assert got == {name: read_table(spark, folder, name).count() for name in loading.SHOP_TABLES}


def test_backfill_day_rerun_replaces_only_its_slice(spark, data_root):
    folder = f"{data_root}/sf0.001"
    p, c, r = (read_table(spark, folder, n) for n in ("purchases", "audiobooks", "daily_rates"))
    out = f"{run_folder(spark, 'test')}/enriched"
    start, end = dt.date(2021, 3, 1), dt.date(2021, 3, 10)
    backfill_by_day(p, c, r, out, start, end)
    before = spark.read.parquet(out)
    snapshot = [tuple(x) for x in before.collect()]
    backfill_by_day(p, c, r, out, start, end, days=[dt.date(2021, 3, 5)])
    after = spark.read.parquet(out)
    assert sorted(map(repr, snapshot)) == sorted(map(repr, (tuple(x) for x in after.collect())))
    in_span = enrich_purchases(p, c, r).where("timestamp >= '2021-03-01' AND timestamp < '2021-03-11'")
    assert same_rows(after.drop("day"), in_span)


def test_backfill_does_not_shuffle_a_large_catalog_every_day(spark, data_root, monkeypatch):
    p, c, r = (read_table(spark, f"{data_root}/sf0.001", n) for n in ("purchases", "audiobooks", "daily_rates"))
    daily = []
    monkeypatch.setattr(load, "enrich_purchases", lambda *args, **options: daily.append(enrich_purchases(*args, **options)) or daily[0])
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in settings:
        spark.conf.set(name, "-1")
    try:
        out, day = f"{run_folder(spark, 'test')}/enriched", dt.date(2021, 3, 5)
        backfill_by_day(p, c, r, out, day, day)
        plan = daily[0]._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1
        expected = enrich_purchases(p, c, r).where("timestamp >= '2021-03-05' AND timestamp < '2021-03-06'")
        assert same_rows(spark.read.parquet(out).drop("day"), expected)
    finally:
        for name in settings:
            spark.conf.unset(name)

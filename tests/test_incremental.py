"""The incremental load repeats a stopped run without adding or losing purchases, and rewrites only what has changed."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkprep.plans import incremental
from sparkprep.session import run_database, run_folder
from sparkprep.sources.schemas import CATALOG, PURCHASES, RATE_PAYLOADS
from sparkprep.sources.tables import read_table


def test_a_stopped_run_is_repeated(spark, data_root, monkeypatch):
    purchases, catalog, payloads = (read_table(spark, f"{data_root}/odd", name) for name in ("purchases", "audiobooks", "rate_payloads"))
    table, root = f"{run_database(spark, 'test')}.sales", run_folder(spark, "test")
    load = lambda at: incremental.load_arrivals(purchases, catalog, payloads, table, root, at)
    first, second = dt.datetime(2020, 12, 1), dt.datetime(2021, 2, 1)
    load(first)

    def stop(*args):
        raise RuntimeError("stopped before the end of the run was stored")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "store_mark", stop)
        with pytest.raises(RuntimeError):
            load(second)
    stopped = spark.table(table).drop("month").collect()
    again = load(second)
    rows = spark.table(table).drop("month")
    assert sorted(map(str, rows.collect())) == sorted(map(str, stopped))
    arrived = purchases.where(f"inserted_at < TIMESTAMP_NTZ '{second}'").select("txn_id").distinct().count()
    assert again[3] == arrived == rows.select("txn_id").distinct().count() == rows.count()


def test_late_purchases_leave_earlier_files_alone(spark):
    day = lambda month, number: dt.datetime(2021, month, number)
    rows = [(1, day(1, 5), "a", 1, "Japan", day(1, 5)), (2, day(1, 30), "b", 1, "Japan", day(2, 9)), (1, day(1, 5), "a", 1, "Japan", day(3, 2))]
    purchases = spark.createDataFrame(rows, PURCHASES)
    catalog = spark.createDataFrame([(1, "Title", None, "Author", None, None, None, None, None, None, "$2.00")], CATALOG)
    body = '{"conversion_rate": {"2021-01-05": 30.0, "2021-01-30": 31.0}}'
    payloads = spark.createDataFrame([(1, "made up", day(1, 31), 200, body)], RATE_PAYLOADS)
    table, root = f"{run_database(spark, 'test')}.sales", run_folder(spark, "test")
    load = lambda at: incremental.load_arrivals(purchases, catalog, payloads, table, root, at)
    files = lambda: set(spark.table(table).inputFiles())
    assert load(day(2, 1))[1:] == (1, 0, 1, 0, 60.0)
    first = files()
    assert load(day(3, 1))[1:] == (1, 0, 2, 0, 122.0)
    assert first < files()
    assert load(day(4, 1))[1:] == (1, 0, 2, 0, 122.0)  # a purchase that arrives again replaces the earlier row
    assert not first & files()


def test_month_starts():
    starts = list(incremental.month_starts(dt.datetime(2020, 11, 1), dt.datetime(2021, 2, 1)))
    assert starts == [dt.datetime(2020, 12, 1), dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)]

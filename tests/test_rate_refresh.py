"""Refreshing the stored rate list, and repricing only the days whose rate changed."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from sparkprep.plans.rates import create_daily_table, refresh_daily_rates, reprice_revised_days
from sparkprep.session import run_database, run_folder
from sparkprep.sinks.tables import publish_table

T = dt.datetime(2021, 6, 2, 12)


def answer(folder, name, body):
    path = folder / name
    path.write_text(body if isinstance(body, str) else json.dumps({"conversion_rate": body}))
    return path.as_uri()


def stored(spark, rows):
    database, root = run_database(spark, "test"), run_folder(spark, "test")
    publish_table(spark.createDataFrame(rows, "date string, conversion_rate double"), f"{database}.rates", root)
    return database, root


def test_refresh_merges_the_latest_answers(spark, tmp_path):
    # Made-up answers: a revised day, a day named twice, a null, an unknown date, and three that cannot be used.
    urls = [
        (1, T, answer(tmp_path, "a", {"2021-05-01": 31.0, "2021-05-02": 32.0})),
        (2, T + dt.timedelta(days=1), answer(tmp_path, "b", '{"conversion_rate": {"2021-05-01": 1, "2021-05-03": 5, "2021-05-01": 33.5}}')),
        (3, T + dt.timedelta(days=2), answer(tmp_path, "c", {"2021-05-01": None, "2021-5-9": 7.0})),
        (4, T + dt.timedelta(days=3), answer(tmp_path, "d", '{"conversion_rate": {"2021-05-01": 99')),
        (5, T, answer(tmp_path, "e", "")),
        (6, T, (tmp_path / "missing").as_uri()),
    ]
    database, root = stored(spark, [("2021-05-01", 30.0), ("2021-05-02", None), ("2021-04-30", None), ("2021-04-29", 29.0)])
    addresses = spark.createDataFrame(urls, "fetch_id long, fetched_at timestamp_ntz, url string")
    expected = {"2021-05-01": 33.5, "2021-05-02": 32.0, "2021-05-03": 5.0, "2021-04-30": None, "2021-04-29": 29.0}
    for order in (addresses, addresses.orderBy(F.desc("fetch_id"))):
        failures = refresh_daily_rates(order, f"{database}.rates", root)
        assert {r["fetch_id"]: r["reason"] for r in failures.collect()} == {4: "bad_json", 5: "empty_body", 6: "http_status"}
        assert {r["date"]: r["conversion_rate"] for r in spark.table(f"{database}.rates").collect()} == expected


def test_only_revised_days_are_rewritten(spark):
    database, root = stored(spark, [("2021-05-01", 30.0), ("2021-05-02", 30.0), ("2021-05-03", None)])
    at = lambda day, hour=1: dt.datetime(2021, 5, day, hour)
    sales = [(1, at(1), 2.0, 30.0, 60.0), (2, at(2), 2.0, 30.0, 60.0), (3, at(2, 23), None, 30.0, None), (4, at(3), 1.0, None, None), (5, at(4), 1.0, None, None)]
    schema = "txn_id long, timestamp timestamp_ntz, Price double, conversion_rate double, THBPrice double"
    table, rates = f"{database}.sales", f"{database}.rates"
    create_daily_table(spark.createDataFrame(sales, schema), table, root)

    files = lambda: {r["day"].day: r["file"] for r in spark.table(table).select("day", F.col("_metadata.file_path").alias("file")).collect()}
    rows = lambda: sorted((r["txn_id"], r["conversion_rate"], r["THBPrice"]) for r in spark.table(table).collect())
    before = files()
    current = [("2021-05-01", 30.0), ("2021-05-02", 31.0), ("2021-05-03", 32.0), ("2021-05-09", 33.0), ("2021-05-04", None)]
    current = spark.createDataFrame(current, "date string, conversion_rate double")
    report = reprice_revised_days(table, rates, current, root)
    assert sorted(map(tuple, report.collect())) == [
        (dt.date(2021, 5, 2), 30.0, 31.0, 2, 60.0, 62.0), (dt.date(2021, 5, 3), None, 32.0, 1, None, 32.0),
    ]
    repriced = [(1, 30.0, 60.0), (2, 31.0, 62.0), (3, 31.0, None), (4, 32.0, 32.0), (5, None, None)]
    after = files()
    assert rows() == repriced
    assert {day for day in before if before[day] != after[day]} == {2, 3}
    assert reprice_revised_days(table, rates, current, root).count() == 0
    assert rows() == repriced and files() == after

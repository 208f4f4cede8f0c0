"""Rate documents: flattening, failure reasons and the latest daily list, against Python's json."""

from __future__ import annotations

import datetime as dt
import json

from sparkprep.sources.rates import document_fields, document_rows, failure_reasons, latest_daily_rates
from sparkprep.sources.schemas import RATE_PAYLOADS
from sparkprep.sources.tables import read_table

T = dt.datetime(2021, 6, 2, 12, 0, 0)
# Made-up service responses: good, revised, partial, broken and failed fetches.
PAYLOADS = [
    (1, "u1", T, 200, '{"conversion_rate": {"2021-05-01": 31.0, "2021-05-02": null}, "inverse_rate": {"2021-05-03": 0.03}}'),
    (2, "u1", T + dt.timedelta(days=1), 200, '{"conversion_rate": {"2021-05-01": 31.5, "2021-5-4": 30.0, "2021-02-30": 1.0}}'),
    (3, "u2", T, 200, '{"conversion_rate": {"2021-05-01": 99.0}'),
    (4, "u2", T, 503, "<html>503</html>"),
    (5, "u3", T, 200, "   "),
    (6, "u3", T, 200, None),
    (7, "u4", T, 200, '{"other": 1}'),
    (8, "u4", T, 200, '[1, 2]'),
    (9, "u5", T + dt.timedelta(days=1), 200, '{"conversion_rate": {"2021-05-01": 32.0}}'),
    (10, "u6", T, 200, '{"conversion_rate": 5}'),
]


def parsed_rows(payloads):
    out = set()
    for fid, _, _, status, body in payloads:
        if status != 200 or body is None:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        series = {k: doc.get(k) if isinstance(doc.get(k), dict) else {} for k in ("conversion_rate", "inverse_rate")}
        for day in set(series["conversion_rate"]) | set(series["inverse_rate"]):
            out.add((fid, day, series["conversion_rate"].get(day), series["inverse_rate"].get(day)))
    return out


def test_document_rows(spark):
    df = spark.createDataFrame(PAYLOADS, RATE_PAYLOADS)
    assert {tuple(r) for r in document_rows(df).collect()} == parsed_rows(PAYLOADS)


def test_failure_reasons(spark):
    df = spark.createDataFrame(PAYLOADS, RATE_PAYLOADS)
    got = {r.fetch_id: r.reason for r in failure_reasons(df).collect()}
    assert got == {3: "bad_json", 4: "http_status", 5: "empty_body", 6: "empty_body", 7: "no_conversion_rate",
                   8: "no_conversion_rate", 10: "no_conversion_rate"}


def test_latest_daily_rates(spark):
    df = spark.createDataFrame(PAYLOADS, RATE_PAYLOADS)
    got = {r.date: r.conversion_rate for r in latest_daily_rates(df).collect()}
    # Fetches 2 and 9 share the latest time; the larger fetch id wins.
    assert got == {"2021-05-01": 32.0}


def test_latest_daily_rates_on_recorded_fetches(spark, data_root):
    for folder in ("sf0.01", "odd"):
        payloads = read_table(spark, f"{data_root}/{folder}", "rate_payloads")
        recorded = [tuple(r) for r in payloads.collect()]
        best = {}
        for fid, _, fetched, status, body in recorded:
            if status != 200 or body is None:
                continue
            try:
                doc = json.loads(body)
            except ValueError:
                continue
            rates = doc.get("conversion_rate") if isinstance(doc, dict) else None
            for day, value in (rates if isinstance(rates, dict) else {}).items():
                try:
                    dt.date.fromisoformat(day)
                except ValueError:
                    continue
                if value is None or len(day) != 10:
                    continue
                if day not in best or (fetched, fid) > best[day][0]:
                    best[day] = ((fetched, fid), float(value))
        got = {r.date: r.conversion_rate for r in latest_daily_rates(payloads).collect()}
        assert got == {d: v for d, (_, v) in best.items()}


def test_only_whole_valid_json_counts(spark):
    good = '{"conversion_rate": {"2021-05-01": 31.5}}'
    # Made-up bodies that are almost valid.
    bad = [good + " trailing", good + "}", good.replace('"', "'"), good + "," + good]
    inside_text = '{"conversion_rate": "{\\"2021-05-01\\": 31.5}"}'
    rows = [(i, "u", 200, body) for i, body in enumerate([good, *bad, inside_text])] + [(9, "u", None, None)]
    payloads = spark.createDataFrame(rows, "fetch_id long, url string, http_status int, body string")
    assert [r["fetch_id"] for r in document_rows(payloads).collect()] == [0]
    reasons = {r["fetch_id"]: r["reason"] for r in failure_reasons(payloads).collect()}
    assert reasons == {1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "no_conversion_rate", 9: "http_status"}


def test_document_fields(spark):
    # Made-up answers: nested, retyped and repeated fields, days in several places, and text that is not JSON.
    bodies = [
        '{"rate": {"2021-05-01": 31.5, "2021-02-30": 1}, "note": null, "days": [{"d": "2021-05-01"}, 2, []]}',
        '{"rate": {"2021-05-02": "31.5"}, "note": true, "note": {}}',
        "3", "[1,", None, "NaN", "{'a': 1}",
    ]
    rows = [(i, "u", T + dt.timedelta(days=i), 200, body) for i, body in enumerate(bodies)] + [(9, "u", T, 503, '{"x": 1}')]
    got = {(r["path"], r["type"]): (r["fetches"], (r["first_fetched"] - T).days, (r["last_fetched"] - T).days)
           for r in document_fields(spark.createDataFrame(rows, RATE_PAYLOADS)).collect()}
    assert got == {
        ("", "object"): (2, 0, 1), ("", "number"): (1, 2, 2), ("/rate", "object"): (2, 0, 1), ("/rate/*", "number"): (1, 0, 0),
        ("/rate/*", "string"): (1, 1, 1), ("/rate/2021-02-30", "number"): (1, 0, 0), ("/note", "null"): (1, 0, 0),
        ("/note", "object"): (1, 1, 1), ("/days", "array"): (1, 0, 0), ("/days[]", "object"): (1, 0, 0),
        ("/days[]", "number"): (1, 0, 0), ("/days[]", "array"): (1, 0, 0), ("/days[]/d", "string"): (1, 0, 0),
    }


def test_a_day_named_twice_has_its_last_value(spark):
    body = '{"conversion_rate": {"2021-05-01": 1, "2021-05-02": 2, "2021-05-01": 3, "2021-05-02": null}}'
    rows = document_rows(spark.createDataFrame([(1, "u", T, 200, body)], RATE_PAYLOADS)).collect()
    assert {(r["date"], r["conversion_rate"]) for r in rows} == {("2021-05-01", 3.0), ("2021-05-02", None)}

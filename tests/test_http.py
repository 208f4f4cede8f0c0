"""Fetching a table of addresses on the executors, with failures as rows."""

from __future__ import annotations

import os
import tempfile

from sparkprep.sources.http import fetch_urls
from sparkprep.sources.rates import document_rows


def test_fetch_reads_documents_and_reports_failures(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up rate documents served from local files.
    docs = {
        "2021-05.json": '{"conversion_rate": {"2021-05-01": 31.0, "2021-05-02": 31.5}}',
        "2021-06.json": '{"conversion_rate": {"2021-06-01": 30.9}, "inverse_rate": {"2021-06-01": 0.0324}}',
    }
    for name, body in docs.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(body)
    urls = [f"file://{folder}/{n}" for n in docs] + [f"file://{folder}/missing.json", "http://host.invalid/x"]
    table = spark.createDataFrame([(u,) for u in urls + urls[:1]], "url string")
    got = {r.url: r for r in fetch_urls(table, timeout=2.0).collect()}
    assert set(got) == set(urls)
    assert got[urls[0]].body == docs["2021-05.json"] and got[urls[0]].error is None
    assert got[urls[2]].body is None and got[urls[2]].error
    assert got[urls[3]].error
    fetched = fetch_urls(table, timeout=2.0).fillna({"http_status": 200})
    rows = {(r.date, r.conversion_rate, r.inverse_rate) for r in document_rows(fetched).collect()}
    assert rows == {("2021-05-01", 31.0, None), ("2021-05-02", 31.5, None), ("2021-06-01", 30.9, 0.0324)}

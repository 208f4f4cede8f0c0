"""Jobs whose row order is part of the result return rows in that order."""

from __future__ import annotations

import pandas as pd

from sparkprep.queries import enrichment, exploration
from tests.helpers import duckdb_frame


def plain(v):
    return None if v is None or v is pd.NA or (isinstance(v, float) and v != v) else v


def test_sorted_dump_orders_by_country_nulls_first(spark, data_root):
    keys = [r.country for r in exploration.sorted_dump(spark, f"{data_root}/odd").collect()]
    nulls = [k for k in keys if k is None]
    assert keys[: len(nulls)] == nulls
    present = keys[len(nulls):]
    assert all(a.encode() <= b.encode() for a, b in zip(present, present[1:]))


def test_country_values_in_code_point_order(spark, data_root):
    folder = f"{data_root}/odd"
    got = [r.country for r in exploration.country_values(spark, folder).collect()]
    expected = list(duckdb_frame(folder, exploration.COUNTRY_VALUES_SQL)["country"].astype(object))
    assert got == [plain(e) for e in expected]
    assert len(exploration.first_countries(spark, folder).collect()) == min(58, len(got))


def test_first_rows_in_total_order(spark, data_root):
    folder = f"{data_root}/odd"
    got = [tuple(r) for r in exploration.dump_first_rows(spark, folder).collect()]
    expected = duckdb_frame(folder, exploration.DUMP_FIRST_ROWS_SQL).astype(object)
    assert [r[:4] for r in got] == [tuple(plain(v) for v in row[:4]) for row in expected.itertuples(index=False, name=None)]


def test_top_books_ranked(spark, data_root):
    rows = enrichment.top_books_by_thb_revenue(spark, f"{data_root}/sf0.01").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    revenues = [r.thb_revenue for r in rows]
    assert all(a >= b for a, b in zip(revenues, revenues[1:]))

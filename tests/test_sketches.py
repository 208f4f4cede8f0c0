"""Merged monthly summaries against the exact ranks of all prices in each span."""

from __future__ import annotations

import numpy as np
import pytest

from sparkprep.functions.parsing import finite, parse_timestamp
from sparkprep.queries import distributions
from sparkprep.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_of_every_span(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    dump, prices = read_table(spark, path, "purchase_dump"), {}
    rows = dump.select(parse_timestamp("timestamp").alias("t"), "price").where(finite("price"))
    for t, price in rows.where("t IS NOT NULL").collect():
        prices.setdefault(t.date().replace(day=1), []).append(price)
    months = sorted(prices)
    got = {(r["from_month"], r["to_month"]): r for r in distributions.price_sketches_by_month(spark, path).collect()}
    assert got.keys() == {(a, b) for a in months for b in months if a <= b}
    for (first, last), row in got.items():
        values = np.concatenate([prices[m] for m in months if first <= m <= last])
        assert row["n"] == len(values)
        assert row["p25"] <= row["p50"] <= row["p75"]
        for q in (0.25, 0.5, 0.75):
            v = row[f"p{int(100 * q)}"]
            assert (values < v).sum() <= (q + 0.01) * len(values) and (values <= v).sum() >= (q - 0.01) * len(values)

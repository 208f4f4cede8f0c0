"""Properties over generated extracts: cleansing is idempotent and keeps rows; histograms count every value."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from sparkprep.operators.distributions import histogram
from sparkprep.plans.cleanse import cleanse_dump
from sparkprep.sources.schemas import PURCHASE_DUMP, VALUE_FIXES

texts = st.one_of(st.none(), st.sampled_from(["Japan", "Japane", "japan", " Canada", "", "ab12cd34", "ab12cd3400",
                                              "AB12CD34", "2021-03-04 05:06:07", "n/a", "2021-02-30 00:00:00"]))
prices = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
rows = st.lists(st.tuples(texts, texts, st.one_of(st.none(), st.integers(0, 5)), texts, prices), max_size=25)
FIXES = [("country", "Japane", "Japan"), ("user_id", "ab12cd3400", "ab12cd34")]


@settings(max_examples=8, deadline=None)
@given(rows)
def test_cleansing_is_idempotent_and_keeps_rows(spark, data):
    dump = spark.createDataFrame(data, PURCHASE_DUMP)
    fixes = spark.createDataFrame(FIXES, VALUE_FIXES)
    once = cleanse_dump(dump, fixes)
    twice = cleanse_dump(once, fixes)
    a, b = once.collect(), twice.collect()
    assert len(a) == len(data)
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    assert all(r.user_id is not None for r in a)
    assert not any(r.country == "Japane" or r.user_id == "ab12cd3400" for r in a)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64)), max_size=40))
def test_histogram_counts_every_finite_value(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    bins = histogram(df, "v", 10).collect()
    finite = [v for v in values if v is not None and math.isfinite(v)]
    assert sum(b.rows for b in bins) == len(finite)
    assert len(bins) == (10 if finite else 0)

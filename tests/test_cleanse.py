"""Cleansing: corrections by lookup, invalid-row reports, filling, outliers and checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkprep.functions.parsing import LOWER_ID_PATTERN
from sparkprep.operators.cleanse import correct_values, invalid_rows, outlier_keys
from sparkprep.plans.cleanse import cleanse_dump, quality_checks, quarantine_reasons
from sparkprep.sources.schemas import PURCHASE_DUMP, VALUE_FIXES
from sparkprep.sources.tables import read_table

# Made-up extract rows for the tests, with the kinds of dirt the real extract has.
ROWS = [
    ("2021-03-04 05:06:07", "ab12cd34", 1, "Japane", 10.0),
    ("n/a", "ab12cd3400", 2, "japan", float("nan")),
    ("2021-03-04 05:06:07", None, 3, " Canada", None),
    ("2021-03-04 05:06:07", "AB12CD34", 635, None, 84.0),
    ("2021-03-04 05:06:07", "AB12CD34", 635, None, 84.0),
    ("2021-02-30 00:00:00", "", None, "Canada", 1.0),
]
FIXES = [("country", "Japane", "Japan"), ("user_id", "ab12cd3400", "ab12cd34"), ("country", "Japane", "Japan")]


def dump(spark):
    return spark.createDataFrame(ROWS, PURCHASE_DUMP)


def fixes(spark):
    return spark.createDataFrame(FIXES, VALUE_FIXES)


def test_correct_values_is_an_exact_lookup(spark):
    pairs = spark.createDataFrame([("Japane", "Japan")], "wrong_value string, right_value string")
    got = [r.country for r in correct_values(dump(spark), "country", pairs).collect()]
    assert got == ["Japan", "japan", " Canada", None, None, "Canada"]


def test_cleanse_keeps_rows_columns_and_is_idempotent(spark):
    once = cleanse_dump(dump(spark), fixes(spark))
    twice = cleanse_dump(once, fixes(spark))
    assert once.columns == ["timestamp", "user_id", "book_id", "country", "price"]
    assert once.count() == len(ROWS)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    users = [r.user_id for r in once.collect()]
    assert users == ["ab12cd34", "ab12cd34", "00000000", "AB12CD34", "AB12CD34", ""]


def test_cleanse_never_shuffles_the_extract(spark):
    # Only the deduplicated fix list is shuffled (inside the broadcast side); the extract streams through.
    plan = cleanse_dump(dump(spark), fixes(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan and "BatchEvalPython" not in plan


def test_two_meanings_of_invalid(spark):
    df = dump(spark)
    distinct_bad = invalid_rows(df, "user_id", LOWER_ID_PATTERN)
    assert distinct_bad.where(F.col("user_id").isNull()).count() == 1
    assert distinct_bad.where(F.col("user_id") == "AB12CD34").count() == 1
    not_rlike = df.where(~F.col("user_id").rlike(LOWER_ID_PATTERN))
    assert not_rlike.where(F.col("user_id") == "AB12CD34").count() == 2
    assert not_rlike.where(F.col("user_id").isNull()).count() == 0


def test_outliers_skip_nan_and_null(spark):
    got = {r[0] for r in outlier_keys(dump(spark), "price", "book_id", 80).collect()}
    assert got == {635}


def test_quality_checks_before_and_after(spark):
    got = {(r.stage, r.rule): r.violations for r in quality_checks(dump(spark), fixes(spark)).collect()}
    assert got[("raw", "listed_wrong_country")] == 1 and got[("cleaned", "listed_wrong_country")] == 0
    assert got[("raw", "listed_wrong_user_id")] == 1 and got[("cleaned", "listed_wrong_user_id")] == 0
    assert got[("raw", "user_id_null")] == 1 and got[("cleaned", "user_id_null")] == 0
    assert got[("raw", "timestamp_unparsed")] == 2 == got[("cleaned", "timestamp_unparsed")]
    assert got[("raw", "price_missing")] == 2 and got[("raw", "price_over_80")] == 2
    assert got[("raw", "user_id_invalid")] == 4 and got[("cleaned", "user_id_invalid")] == 3
    assert len(got) == 14


def test_quarantine_reasons_in_order(spark):
    got = [r.reject_reason for r in quarantine_reasons(cleanse_dump(dump(spark), fixes(spark))).collect()]
    assert got == [None, "bad_timestamp", "bad_price", "bad_user_id", "bad_user_id", "bad_timestamp"]


def test_quality_checks_on_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    got = {(r.stage, r.rule): r.violations for r in quality_checks(
        read_table(spark, folder, "purchase_dump"), read_table(spark, folder, "value_fixes")).collect()}
    assert got[("cleaned", "listed_wrong_country")] == 0
    assert got[("cleaned", "listed_wrong_user_id")] == 0
    assert got[("cleaned", "user_id_null")] == 0
    assert got[("raw", "price_over_80")] == got[("cleaned", "price_over_80")]

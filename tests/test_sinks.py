"""CSV round trips, single-file guard, schema-checked loads, atomic replacement and merges."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from sparkprep.session import run_database, run_folder
from sparkprep.sinks import tables
from sparkprep.sinks.csv import read_csv, write_csv
from sparkprep.sinks.tables import append_table, load_csv_table, merge_by_key, publish_table
from sparkprep.sources.schemas import CLEANED_DUMP

# Made-up cleansed rows whose values CSV tends to damage.
ROWS = [
    (dt.datetime(2021, 3, 14, 2, 30, 0), "00000000", 1, 'a "b", c', float("nan")),
    (dt.datetime(2021, 3, 4, 5, 6, 7, 123456), " ab12cd34 ", None, "ประเทศไทย", 84.0),
    (None, "ab12cd34\n", 3, "Côte d'Ivoire", None),
    (dt.datetime(2020, 7, 1, 0, 0, 0), "AB12CD34", 4, None, 1e-7),
]


def cleaned(spark):
    return spark.createDataFrame(ROWS, CLEANED_DUMP)


def as_set(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("single", [False, True])
def test_csv_round_trip_keeps_values(spark, single):
    path = f"{run_folder(spark, 'test')}/out"
    write_csv(cleaned(spark).repartition(3), path, one_file=single)
    assert as_set(read_csv(spark, path, CLEANED_DUMP)) == as_set(cleaned(spark))
    files = spark.read.text(path).select(F.input_file_name().alias("f")).distinct().count()
    assert files == 1 if single else files >= 1
    with pytest.raises(Exception):
        write_csv(cleaned(spark), path)


def test_csv_text_and_empty_values(spark):
    path = f"{run_folder(spark, 'test')}/out"
    rows = spark.createDataFrame([(dt.datetime(2021, 3, 14, 2, 30), "", 1, "", 2.0)], CLEANED_DUMP)
    write_csv(rows, path)
    assert {r[0] for r in spark.read.text(path).collect()} >= {'2021-03-14 02:30:00,"",1,"",2.0'}
    assert as_set(read_csv(spark, path, CLEANED_DUMP)) == as_set(rows)
    assert read_csv(spark, path, CLEANED_DUMP, empty_as_null=True).first()["country"] is None


def test_csv_parts_take_less_space_than_their_text(spark):
    path = f"{run_folder(spark, 'test')}/out"
    rows = spark.range(5000).select("id", F.lit("The same long title of one book").alias("title"))
    write_csv(rows, path)
    stored = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0]
    text = spark.read.text(path).agg(F.sum(F.octet_length("value") + 1)).first()[0]
    assert stored < text / 5
    assert as_set(read_csv(spark, path, rows.schema)) == as_set(rows)


def test_schema_checked_load_fails_whole(spark):
    base = run_folder(spark, "test")
    table = f"`{run_database(spark, 'test')}`.`t`"
    spark.createDataFrame([], CLEANED_DUMP).write.format("parquet").saveAsTable(table)
    good, bad = f"{base}/good", f"{base}/bad"
    write_csv(cleaned(spark), good)
    load_csv_table(spark, good, table, schema=CLEANED_DUMP)
    assert spark.table(table).count() == 4
    # A made-up export with one line that does not fit the declared types.
    spark.createDataFrame([("2021-01-01 00:00:00", "x", "not a number", "c", "1.0")],
                          "timestamp string, user_id string, book_id string, country string, price string").write.options(
        header="true").csv(bad)
    with pytest.raises(Exception):
        load_csv_table(spark, bad, table, schema=CLEANED_DUMP)
    assert spark.table(table).count() == 4


def test_detected_types_and_append(spark):
    base = run_folder(spark, "test")
    table = f"`{run_database(spark, 'test')}`.`t`"
    write_csv(cleaned(spark), f"{base}/csv")
    for _ in range(2):
        load_csv_table(spark, f"{base}/csv", table)
    got = spark.table(table)
    assert dict(got.dtypes) == {"timestamp": "timestamp_ntz", "user_id": "string", "book_id": "bigint",
                                "country": "string", "price": "double"}
    assert got.count() == 8


def test_publish_replaces_and_merge_is_idempotent(spark):
    root = run_folder(spark, "test")
    table = f"`{run_database(spark, 'test')}`.`t`"
    publish_table(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), table, root)
    publish_table(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), table, root)
    assert spark.table(table).count() == 2
    incoming = spark.createDataFrame([(2, "B"), (3, "c"), (3, "c")], "k long, v string")
    merge_by_key(incoming, table, "k", root)
    merge_by_key(incoming, table, "k", root)
    assert as_set(spark.table(table)) == [repr((1, "a")), repr((2, "B")), repr((3, "c"))]


def test_merge_shuffles_keys_but_no_whole_rows(spark, monkeypatch):
    root, table = run_folder(spark, "test"), f"`{run_database(spark, 'test')}`.`t`"
    row = "k long, v string"
    publish_table(spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], row), table, root)
    merged, publish = [], tables.publish_table
    monkeypatch.setattr(tables, "publish_table", lambda df, *args: merged.append(df) or publish(df, *args))
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in settings:
        spark.conf.set(name, "-1")
    try:
        merge_by_key(spark.createDataFrame([(2, "B"), (3, "c")], row), table, "k", root, one_row_per_key=True)
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert "Exchange hashpartitioning" not in merged[0]._jdf.queryExecution().executedPlan().toString()
    assert as_set(spark.table(table)) == sorted(map(repr, [(1, "a"), (2, "B"), (3, "c"), (None, "n")]))


def test_append_creates_then_appends(spark):
    table = f"`{run_database(spark, 'test')}`.`t{uuid.uuid4().hex[:6]}`"
    df = spark.createDataFrame([(1,)], "k long")
    append_table(df, table)
    append_table(df, table)
    assert spark.table(table).count() == 2


def test_publish_follows_new_columns_and_refuses_lost_ones(spark):
    root = run_folder(spark, "test")
    table = f"`{run_database(spark, 'test')}`.`t`"
    publish_table(spark.createDataFrame([(1,)], "k long"), table, root)
    publish_table(spark.createDataFrame([(1, "a")], "k long, v string"), table, root)
    assert as_set(spark.table(table)) == [repr((1, "a"))]
    for schema in ("k long", "k string, v string"):
        with pytest.raises(ValueError):
            publish_table(spark.createDataFrame([], schema), table, root)
    assert spark.table(table).count() == 1

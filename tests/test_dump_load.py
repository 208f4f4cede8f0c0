"""Loading an extract: every row is loaded, a repeat or set aside, and a load that does not add up changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sparkprep.plans import load
from sparkprep.session import run_database, run_folder
from sparkprep.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_add_up_and_reruns_agree(spark, data_root, folder):
    dump, fixes, rates = (read_table(spark, f"{data_root}/{folder}", n) for n in ("purchase_dump", "value_fixes", "daily_rates"))
    table, root = f"`{run_database(spark, 'test')}`.`cleaned`", run_folder(spark, "test")
    counts = load.load_cleaned_dump(dump, fixes, rates, table, root)
    first = spark.table(table)
    assert counts.loaded + counts.repeated + counts.quarantined == dump.count()
    assert counts.loaded == first.count() and counts.repeated > 0
    quarantined = spark.read.parquet(counts.quarantine)
    assert quarantined.count() == counts.quarantined and quarantined.where("reject_reason IS NULL").count() == 0
    rows = sorted(map(repr, first.collect()))
    again = load.load_cleaned_dump(dump.unionByName(dump.limit(50)).orderBy(F.rand(1)), fixes, rates, table, root)
    assert again.loaded == counts.loaded and sorted(map(repr, spark.table(table).collect())) == rows


def test_an_extract_that_changes_meanwhile_is_not_loaded(spark, data_root):
    dump, fixes, rates = (read_table(spark, f"{data_root}/sf0.001", n) for n in ("purchase_dump", "value_fixes", "daily_rates"))
    table, root = f"`{run_database(spark, 'test')}`.`cleaned`", run_folder(spark, "test")
    landing = f"{root}/extract"
    dump.write.parquet(landing)
    load.load_cleaned_dump(spark.read.parquet(landing), fixes, rates, table, root)
    before = spark.table(table).count()
    chance = F.udf(lambda _: os.urandom(1)[0] < 128, "boolean").asNondeterministic()
    changing = dump.where(chance("price"))  # other rows each time it is read
    with pytest.raises(load.RowsUnaccounted):
        load.load_cleaned_dump(changing, fixes, rates, table, root)
    assert spark.table(table).count() == before

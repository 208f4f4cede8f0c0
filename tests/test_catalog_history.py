"""The catalog history keeps every version of a book, and reloading changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkprep.plans.catalog_history import DeliveryOutOfOrder, load_delivery
from sparkprep.session import run_database, run_folder

D = [dt.date(2021, month, 1) for month in (1, 2, 3)]


def test_versions_follow_the_deliveries(spark):
    table, root = f"{run_database(spark, 'test')}.books", run_folder(spark, "test")
    load = lambda rows, day: load_delivery(spark.createDataFrame(rows, "Book_ID long, title string, Price string"), table, day, root)
    history = lambda: {(r["Book_ID"], r["Price"], r["valid_from"], r["valid_to"]) for r in spark.table(table).collect()}

    load([(1, "a", None), (2, "b", "$1"), (3, "c", "$3")], D[0])
    load([(1, "a", None), (2, "b", "$2")], D[1])
    load([(1, "a", "$1"), (2, "b", "$2"), (3, "c", "$3")], D[2])
    expected = {
        (1, None, D[0], D[2]), (1, "$1", D[2], None), (2, "$1", D[0], D[1]), (2, "$2", D[1], None), (3, "$3", D[0], D[1]), (3, "$3", D[2], None),
    }
    assert history() == expected
    load([(1, "a", "$1"), (2, "b", "$2"), (3, "c", "$3")], D[2])
    assert history() == expected and spark.table(table).count() == 6

    load([(2, "b", "$5"), (3, "c", "$3")], D[2])  # a corrected delivery of the same day
    assert history() == expected - {(1, "$1", D[2], None), (2, "$2", D[1], None)} | {(2, "$2", D[1], D[2]), (2, "$5", D[2], None)}
    with pytest.raises(DeliveryOutOfOrder):
        load([(1, "a", "$1")], D[1])

"""Run folders and databases live under the session's shared checkpoint folder."""

from __future__ import annotations

from sparkprep.session import run_database, run_folder, shared_root


def test_run_folders_are_unique_and_shared(spark):
    root = shared_root(spark)
    a, b = run_folder(spark, "x"), run_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_run_database_is_located_in_the_shared_folder(spark):
    db = run_database(spark, "t")
    location = spark.sql(f"DESCRIBE DATABASE `{db}`").where("info_name = 'Location'").first()["info_value"]
    assert shared_root(spark).replace("file:", "").rstrip("/") in location

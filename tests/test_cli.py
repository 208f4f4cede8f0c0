"""The command-line runner lists every job and runs one."""

from __future__ import annotations

from sparkprep.__main__ import jobs, main


def test_lists_jobs_with_the_job_signature():
    registry = jobs()
    assert "enrich_purchases" in registry and "price_box_stats" in registry
    assert "shop_database" not in registry
    assert len(registry) >= 60


def test_runs_a_job_to_an_output_folder(spark, data_root, tmp_path):
    out = str(tmp_path / "hist")
    assert main(["run", "price_histogram", f"{data_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10

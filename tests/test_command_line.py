"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

from landfall.__main__ import jobs, main
from landfall.plans.workspace import new_run


def test_runs_a_job_to_parquet(spark, sf):
    out = new_run(spark, "test-cli") + "/out"
    assert main(["count_landed_rows", sf, "--out", out]) == 0
    assert spark.read.parquet(out).first()["n"] == spark.read.parquet(f"{sf}/landed_accounts.parquet").count()

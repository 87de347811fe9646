"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from landfall.plans import record_jobs, table_jobs, topic_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_decode_has_one_python_node_and_pushes_the_topic_filter(spark, sf):
    plan = plan_of(record_jobs.decode_topic_batch(spark, sf))
    assert plan.count("ArrowEvalPython") == 1
    assert "(topic#" in plan and "= obj_ledger_main)" in plan
    assert "Exchange" not in plan


def test_equality_filter_reaches_the_parquet_scan(spark, sf):
    plan = plan_of(table_jobs.filter_landed_equals(spark, sf))
    assert "PushedFilters: [IsNotNull(GENDER), EqualTo(GENDER,F)]" in plan


def test_group_count_reads_one_column(spark, sf):
    plan = plan_of(table_jobs.count_landed_by_column(spark, sf))
    assert "ReadSchema: struct<GENDER:string>" in plan


def test_top_keys_limit_each_partition_before_the_shuffle(spark, sf):
    plan = plan_of(topic_jobs.key_skew_top_keys(spark, sf))
    assert "WindowGroupLimit" in plan and "Partial" in plan

"""Tables changed in place: merges are idempotent, replacement keeps readers whole."""

from __future__ import annotations

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.operators import accounts, messages
from landfall.plans import table_jobs
from landfall.plans.workspace import new_run
from landfall.sources.tables import append_table, compact_table, list_data_files, read_table

from conftest import assert_same_rows, duck_for, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_account_merge_is_idempotent_and_incremental(spark, folder):
    rows = table_jobs.landed_accounts(spark, folder)
    path = new_run(spark, "test-merge") + "/current"
    early = rows.where(F.col("AuditColumn") < rows.approxQuantile("AuditColumn", [0.5], 0.0)[0])
    accounts.merge_into_current(early, path)
    accounts.merge_into_current(rows, path)
    once = rows_of(read_table(spark, path))
    accounts.merge_into_current(rows, path)
    assert rows_of(read_table(spark, path)) == once
    assert_same_rows(read_table(spark, path), duck_for(folder), table_jobs.LATEST_ACCOUNT_VERSION_SQL)


def test_compacted_topic_merge_is_idempotent(spark, folder):
    msgs = spark.read.parquet(f"{folder}/topic_messages.parquet")
    path = new_run(spark, "test-compact") + "/latest"
    messages.merge_compacted(msgs.where(F.col("offset") % 2 == 0), path)
    messages.merge_compacted(msgs, path)
    once = rows_of(read_table(spark, path))
    messages.merge_compacted(msgs, path)
    assert rows_of(read_table(spark, path)) == once
    assert once == rows_of(messages.latest_per_key(msgs))


def test_dedupe_table_replaces_the_directory(spark, folder):
    path = new_run(spark, "test-dedupe") + "/accounts"
    table_jobs.landed_accounts(spark, folder).repartition(4).write.parquet(path)
    retired = accounts.dedupe_table(spark, path)
    assert retired is not None
    assert_same_rows(read_table(spark, path), duck_for(folder), table_jobs.DISTINCT_ROWS_SQL)


def test_readers_of_a_replaced_table_finish_on_its_old_files(spark, folder):
    path = new_run(spark, "test-readers") + "/accounts"
    table_jobs.landed_accounts(spark, folder).repartition(12).write.parquet(path)
    reader, want, files = read_table(spark, path), rows_of(read_table(spark, path)), list_data_files(spark, path)
    compact_table(spark, path)
    compacted = read_table(spark, path)
    assert len(list_data_files(spark, path)) < len(files)
    accounts.dedupe_table(spark, path)
    assert rows_of(reader) == rows_of(compacted) == want
    assert rows_of(read_table(spark, path)) == sorted(set(want), key=repr)
    append_table(reader, path)
    assert read_table(spark, path).count() == len(want) + len(set(want))


@st.composite
def account_rows(draw):
    rows = []
    for _ in range(draw(st.integers(min_value=1, max_value=14))):
        values = {f: "x" for f in accounts.ACCOUNT_FIELDS}
        values["ACCOUNTNUMBER"] = draw(st.sampled_from(["", "A", "B", "C"]))
        values["COUNTRY"] = draw(st.sampled_from(["IN", " in", "India", ""]))
        values["CITY"] = draw(st.sampled_from(["Orlen", "orlen", "Sévry"]))
        row = tuple(values[f] for f in accounts.ACCOUNT_FIELDS) + (draw(st.integers(min_value=0, max_value=6)),)
        rows.append(row)
        if draw(st.booleans()):
            rows.append(row)
    return rows


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(account_rows(), st.sampled_from([1, 2, 1000]))
def test_account_reports_on_random_tables(spark, rows, bucket_ms):
    schema = ", ".join(f"{f} string" for f in accounts.ACCOUNT_FIELDS) + ", AuditColumn bigint"
    df = spark.createDataFrame(rows, schema)
    con = duckdb.connect()
    con.execute(f"CREATE TABLE landed_accounts ({schema.replace(' string', ' VARCHAR').replace(' bigint', ' BIGINT')})")
    con.executemany(f"INSERT INTO landed_accounts VALUES ({', '.join('?' * 26)})", rows)
    assert_same_rows(accounts.latest_accounts(df), con, table_jobs.LATEST_ACCOUNT_VERSION_SQL)
    assert_same_rows(accounts.version_history(df, bucket_ms), con, table_jobs.ACCOUNT_VERSION_HISTORY_SQL)
    assert_same_rows(accounts.change_summary(df), con, table_jobs.ACCOUNT_CHANGES_PER_BATCH_SQL)
    assert_same_rows(accounts.accounts_by_country(df), con, table_jobs.CURRENT_ACCOUNTS_PER_COUNTRY_SQL)

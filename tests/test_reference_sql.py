"""Jobs compared with DuckDB statements of what they return, at sf0.01 and on odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from landfall.plans import table_jobs as tj
from landfall.plans import topic_jobs as pj

from conftest import assert_same_rows, duck_for, normal

CASES = [
    (tj.count_landed_rows, tj.LANDED_ROW_COUNT_SQL),
    (tj.count_landed_by_column, tj.ROWS_PER_GENDER_SQL),
    (tj.filter_landed_equals, tj.FEMALE_ROWS_SQL),
    (tj.transform_filter_append, tj.COUNTRY_IN_ROWS_SQL),
    (tj.append_landed_batch, tj.ROWS_TWICE_SQL),
    (tj.dedupe_landed_rows, tj.DISTINCT_ROWS_SQL),
    (tj.upsert_latest_accounts, tj.LATEST_ACCOUNT_VERSION_SQL),
    (tj.account_version_history, tj.ACCOUNT_VERSION_HISTORY_SQL),
    (tj.account_change_summary, tj.ACCOUNT_CHANGES_PER_BATCH_SQL),
    (tj.current_accounts_by_country, tj.CURRENT_ACCOUNTS_PER_COUNTRY_SQL),
    (tj.field_fill_profile, tj.COLUMN_FILL_PROFILE_SQL),
    (tj.landed_batch_sizes, tj.ROWS_PER_AUDIT_STAMP_SQL),
    (pj.dedupe_redelivered_messages, pj.DISTINCT_MESSAGES_SQL),
    (pj.dedupe_retried_payloads, pj.RETRIED_PAYLOADS_SQL),
    (pj.partition_offset_summary, pj.PARTITION_SUMMARY_SQL),
    (pj.consumer_lag_by_partition, pj.CONSUMER_LAG_SQL),
    (pj.offset_gap_report, pj.OFFSET_GAPS_SQL),
    (pj.late_message_report, pj.LATE_MESSAGES_SQL),
    (pj.payload_size_by_topic, pj.PAYLOAD_SIZES_SQL),
    (pj.key_skew_top_keys, pj.TOP_KEYS_SQL),
    (pj.latest_value_per_key, pj.LATEST_PER_KEY_SQL),
    (pj.customer_activity_summary, pj.KEY_ACTIVITY_SQL),
    (pj.topic_hourly_counts_stream, pj.HOURLY_COUNTS_SQL),
    (pj.key_activity_sessions, pj.KEY_SESSIONS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, duck, job, sql):
    assert_same_rows(job(spark, sf), duck, sql)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck_for(odd), sql)


def test_hourly_counts_with_lateness_emit_closed_hours_exactly(spark, sf, duck):
    """With a watermark, an hour is written once it is closed, with its exact count."""
    got = {(r["topic"], normal(r["window_start"])): r["n_rows"] for r in pj.topic_hourly_counts_stream(spark, sf, "1 second").collect()}
    exact = {(t, normal(w)): n for t, w, n, _ in duck.execute(pj.HOURLY_COUNTS_SQL).fetchall()}
    last = duck.execute('SELECT max("timestamp") FROM topic_messages').fetchall()[0][0]
    closed_before = normal(last) - dt.timedelta(hours=1, seconds=1)
    assert got and all(exact[k] == n for k, n in got.items())
    # The watermark starts at the epoch, so hours before 1970 count as late.
    assert all(k in got for k in exact if dt.datetime(1970, 1, 1) <= k[1] <= closed_before)

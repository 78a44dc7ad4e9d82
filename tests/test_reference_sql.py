"""Jobs over whole tables compared with their reference SQL (DuckDB)."""

from __future__ import annotations

import pytest

from eventlens import jobs
from eventlens.plans import iteration_sql, messages_sql, sessions_sql, text_sql
from eventlens.plans import transactions_sql as T

from conftest import assert_same_rows

CASES = [
    (jobs.fraud_alerts, T.FRAUD_ALERTS),
    (jobs.fraud_alerts_event_time, T.FRAUD_ALERTS_EVENT_TIME),
    (jobs.fraud_alert_counts, T.FRAUD_ALERT_COUNTS),
    (jobs.account_amount_sums, T.ACCOUNT_AMOUNT_SUMS),
    (jobs.account_session_totals, T.ACCOUNT_SESSION_TOTALS),
    (jobs.account_window_totals, T.ACCOUNT_WINDOW_TOTALS),
    (jobs.rank_transactions_by_amount, T.RANK_TRANSACTIONS_BY_AMOUNT),
    (jobs.smallest_two_per_account, T.SMALLEST_TWO_PER_ACCOUNT),
    (jobs.split_amounts, T.SPLIT_AMOUNTS),
    (jobs.format_event_time, T.FORMAT_EVENT_TIME),
    (jobs.calendar_columns, T.CALENDAR_COLUMNS),
    (jobs.sql_table_view, T.SQL_TABLE_VIEW),
    (jobs.session_sums, sessions_sql.SESSION_SUMS),
    (jobs.word_count, text_sql.WORD_COUNT),
    (jobs.tokenize_lines, text_sql.TOKENIZE_LINES),
    (jobs.top_words_per_source, text_sql.TOP_WORDS_PER_SOURCE),
    (jobs.countdown, iteration_sql.COUNTDOWN),
    (jobs.decode_json_by_name, messages_sql.DECODE_JSON_BY_NAME),
    (jobs.project_order_fields, messages_sql.PROJECT_ORDER_FIELDS),
    (jobs.decode_typed_orders, messages_sql.DECODE_TYPED_ORDERS),
    (jobs.decode_typed_details, messages_sql.DECODE_TYPED_DETAILS),
    (jobs.decode_as_text, messages_sql.DECODE_AS_TEXT),
    (jobs.parse_create_time, messages_sql.PARSE_CREATE_TIME),
    (jobs.read_topic_earliest, messages_sql.READ_TOPIC_EARLIEST),
    (jobs.read_topic_from_offsets, messages_sql.READ_TOPIC_FROM_OFFSETS),
    (jobs.read_topic_pattern, messages_sql.READ_TOPIC_PATTERN),
    (jobs.write_topic_messages, messages_sql.WRITE_TOPIC_MESSAGES),
    (jobs.detail_word_counts, messages_sql.DETAIL_WORD_COUNTS),
    (jobs.encode_order_feed, messages_sql.ENCODE_ORDER_FEED),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    # Alerts are rare; the smallest table set may hold none.
    assert_same_rows(job(spark, data_dir), sql, data_dir,
                     allow_empty=(folder == "sf001" and "fraud" in job.__name__))

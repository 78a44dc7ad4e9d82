"""Plan checks: batch jobs stay JVM-side, and scans read only what they need."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from eventlens import jobs
from eventlens.operators.sequences import gap_sessions
from eventlens.plans import transactions
from eventlens.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "FlatMapCoGroupsInPandas", "PythonUDF")


def alerts_before_writing(spark, data_dir):
    return transactions.fraud_alerts(read_table(spark, data_dir, "transactions"))


BATCH_JOBS = [
    jobs.order_detail_window_join, jobs.tumbling_type_counts, jobs.tumbling_id_lists,
    alerts_before_writing, jobs.fraud_alerts_event_time, jobs.account_amount_sums,
    jobs.account_session_totals, jobs.account_window_totals, jobs.smallest_two_per_account,
    jobs.session_sums, jobs.word_count, jobs.top_words_per_source, jobs.decode_json_by_name,
    jobs.split_amounts, jobs.calendar_columns,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_table_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_topic_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(jobs.tumbling_type_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), In(topic, [order-details])" in plan or \
        "EqualTo(topic,order-details)" in plan, plan
    assert "key:binary" not in plan


def test_top_n_limits_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.smallest_two_per_account(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2, plan


def test_fraud_lag_needs_one_shuffle(spark, sf001):
    plan = _plan(alerts_before_writing(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_sessions_shuffle_the_columns_of_the_table_once(spark, sf001):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.session_sums(spark, sf001).explain(mode="formatted")
    assert re.findall(r"Exchange\nInput \[(\d+)\]", out.getvalue()) == ["4"], out.getvalue()


def test_hot_sessions_are_not_joined_with_their_parts(spark, sf001):
    events = read_table(spark, sf001, "session_events")
    plan = _plan(gap_sessions(events, ["session_key"], F.col("ts_ms"), [F.col("ts_ms"), F.col("seq")],
                              3, hot_rows=50)).split("== Physical Plan ==")[1]
    assert "SortMergeJoin" not in plan, plan


@pytest.mark.parametrize("job,topics", [(jobs.tumbling_type_counts, 1),
                                        (jobs.order_detail_window_join, 2),
                                        (jobs.parse_create_time, 1)])
def test_each_message_is_parsed_once(spark, sf001, job, topics):
    plan = _plan(job(spark, sf001)).split("== Optimized Logical Plan ==")[1]
    assert plan.split("== Physical Plan ==")[0].count("from_json(ArrayType(") == topics, plan

"""Order-feed jobs compared with their reference SQL on the small and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.plans import orders as O
from eventlens.plans import orders_sql as Q
from eventlens.sources.topics import read_topics
from eventlens.tables import table_path

from conftest import assert_same_rows

CASES = [
    ("window join", O.order_detail_window_join, Q.ORDER_DETAIL_WINDOW_JOIN),
    ("type counts after join", O.order_type_counts, Q.ORDER_TYPE_COUNTS),
    ("tumbling counts", O.tumbling_type_counts, Q.TUMBLING_TYPE_COUNTS),
    ("tumbling id lists", O.tumbling_id_lists, Q.TUMBLING_ID_LISTS),
    ("window assignment", O.assign_tumbling_windows, Q.ASSIGN_TUMBLING_WINDOWS),
    ("running watermark", O.running_watermark, Q.RUNNING_WATERMARK),
    ("lateness status", O.lateness_status_table, Q.LATENESS_STATUS),
    ("ids with late", O.order_ids_with_late, Q.ORDER_IDS_WITH_LATE),
    ("too late", O.too_late_details, Q.TOO_LATE_DETAILS),
    ("revisions", O.order_id_list_revisions, Q.ORDER_ID_LIST_REVISIONS),
    ("labelled", O.labelled_output, Q.LABELLED_OUTPUT),
    ("late audit", O.feed_late_audit, Q.FEED_LATE_AUDIT),
    ("pairing audit", O.order_pairing_audit, Q.ORDER_PAIRING_AUDIT),
    ("delay losses", O.watermark_delay_losses, Q.WATERMARK_DELAY_LOSSES),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("label,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, label, job, sql):
    data_dir = request.getfixturevalue(folder)
    records = read_topics(spark, table_path(data_dir, "feed_records"),
                          topics=["orders", "order-details"])
    # The smallest table set may hold no late rows at all; the odd set must.
    assert_same_rows(job(records), sql, data_dir, allow_empty=(folder == "sf001"))


def test_audits_agree_with_the_jobs_they_explain(spark, odd):
    records = read_topics(spark, table_path(odd, "feed_records"), topics=["orders", "order-details"])
    audit = O.order_pairing_audit(records).groupBy("topic").agg(F.sum("pairs")).collect()
    counted = O.order_type_counts(records).agg(F.sum("pairs")).first()[0]
    assert [r[1] for r in audit] == [counted, counted] and counted > 0
    losses = O.watermark_delay_losses(records).where("delay_s > 60").agg(F.sum("records")).first()[0]
    assert losses == O.feed_late_audit(records).count() > 0


def test_watermark_is_independent_of_bucket_count(spark, sf001):
    records = read_topics(spark, table_path(sf001, "feed_records"), topics=["order-details"])
    details = O.valid_details(records)
    one = O.tag_lateness(details, buckets=1).select("partition", "offset", "watermark_ms")
    many = O.tag_lateness(details, buckets=37).select("partition", "offset", "watermark_ms")
    assert sorted(one.collect()) == sorted(many.collect())


def test_idle_inputs_change_nothing_when_no_topic_goes_silent(spark, sf001):
    records = read_topics(spark, table_path(sf001, "feed_records"),
                          topics=["orders", "order-details"])
    never_idle = O.idle_source_counts(records, idle_ms=10 ** 15)
    assert sorted(never_idle.collect()) == sorted(O.order_type_counts(records).collect())


def test_a_silent_topic_stops_holding_windows_back(spark):
    # Made-up feed: details stop after the first minute while orders keep arriving.
    import datetime as dt
    t0 = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(0, 600, 5):
        ts = t0 + dt.timedelta(seconds=i)
        ct = (ts + dt.timedelta(hours=8)).strftime("%Y-%m-%d %H:%M:%S")
        rows.append(("orders", 0, i, ts, None,
                     f'{{"id":"{i}","createTime":"{ct}","orderId":"o{i}"}}'.encode()))
        if i < 60 or i == 400:
            rows.append(("order-details", 0, i, ts + dt.timedelta(seconds=1 if i < 60 else 200),
                         None, f'{{"id":"{i}","createTime":"{ct}","orderType":"a",'
                               f'"orderDetail":"d"}}'.encode()))
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, "
                                     "timestamp TIMESTAMP, key BINARY, value BINARY")
    held = {r["window_start"] for r in O.order_type_counts(df).collect()}
    released = {r["window_start"] for r in O.idle_source_counts(df).collect()}
    # The detail of id 400 arrives 200 s late: with details silent, the orders'
    # watermark alone has passed its window, so it is dropped; otherwise it pairs.
    assert len(released) == len(held) - 1

"""Jobs with several outputs: each table holds its rows, and later runs only add to it."""

from __future__ import annotations

from eventlens import jobs
from eventlens.plans import orders

# Made-up feed: (topic, id, seconds of createTime, second of arrival).
FEED = [("orders", 1, 0, 0), ("order-details", 1, 0, 1), ("orders", 2, 100, 100),
        ("order-details", 2, 100, 101), ("order-details", 1, 0, 110), ("order-details", 3, 85, 111)]


def _records(spark):
    fields = {"orders": '"orderId":"o"', "order-details": '"orderType":"a","orderDetail":"d"'}
    rows = [(topic, k, 1_717_200_000 + arrival, f'{{"id":{i},"createTime":'
             f'"2024-06-01 08:{s // 60:02}:{s % 60:02}",{fields[topic]}}}')
            for k, (topic, i, s, arrival) in enumerate(FEED)]
    rows.append(("order-details", 99, 1_717_200_200, '{"id":4,'))  # made up: a broken message
    return spark.createDataFrame(rows, "topic string, offset long, at long, text string").selectExpr(
        "topic", "0 as partition", "offset", "timestamp_seconds(at) as timestamp",
        "cast(null as binary) as key", "cast(text as binary) as value")


def _ids(spark, path, column="offset"):
    return sorted(r[column] for r in spark.read.parquet(str(path)).collect())


def test_join_counts_set_dropped_and_broken_records_aside(spark, tmp_path):
    feed = _records(spark)
    for run, records in ((1, feed), (1, feed), (2, feed.where("offset <> 5"))):
        counts = orders.order_type_outputs(records, output=str(tmp_path))
        assert counts["join late"].count() == 0
        # Over the same records again, a run adds nothing.
        assert len(_ids(spark, tmp_path / "results", "pairs")) == 2 * run
        assert _ids(spark, tmp_path / "dropped") == [4] * run
        broken = spark.read.parquet(str(tmp_path / "quarantine")).collect()
        assert [(r["offset"], bytes(r["value"])) for r in broken] == [(99, b'{"id":4,')] * run
        assert all(r["reason"] for r in broken)


def test_a_run_that_broke_off_writes_only_what_is_missing(spark, tmp_path):
    orders.order_type_outputs(_records(spark), output=str(tmp_path))
    for name in ("results", "dropped"):
        (part,) = (tmp_path / name).glob("run=*")
        part.rename(tmp_path / name / "_attempt-lost")  # as if the run had stopped before this
    orders.order_type_outputs(_records(spark), output=str(tmp_path))
    assert _ids(spark, tmp_path / "results", "pairs") == [1, 1]
    assert _ids(spark, tmp_path / "dropped") == [4]
    assert _ids(spark, tmp_path / "quarantine") == [99]


def test_id_lists_set_too_late_records_aside(spark, tmp_path):
    lists = orders.order_ids_with_late(_records(spark), str(tmp_path)).collect()
    assert sorted(r["ids"] for r in lists) == [["1"], ["2"], ["3"]]
    assert _ids(spark, tmp_path / "late") == [4]
    assert _ids(spark, tmp_path / "quarantine") == [99]
    orders.order_id_list_revisions(_records(spark), str(tmp_path))
    assert _ids(spark, tmp_path / "revisions", "revision") == [0, 0, 0]
    orders.feed_late_audit(_records(spark), output=str(tmp_path / "audit"))
    assert _ids(spark, tmp_path / "audit" / "late") == [4]


def test_alerts_and_published_messages_are_written(spark, sf001, tmp_path):
    for _ in range(2):  # the repeated run adds nothing
        alerts = jobs.fraud_alerts(spark, sf001, str(tmp_path), run="first")
    assert alerts.count() == spark.read.parquet(str(tmp_path / "alerts")).count() > 0
    lines = [r["value"] for r in spark.read.text(str(tmp_path / "alert log")).collect()]
    assert len(lines) == alerts.count() and all(" WARN alert account=" in x for x in lines)
    feed = jobs.encode_order_feed(spark, sf001, str(tmp_path / "feed"))
    assert {p.name for p in (tmp_path / "feed").glob("topic=*")} == {
        "topic=orders", "topic=order-details"}
    assert feed.columns == ["topic", "tick_id", "value", "send_at"]

"""Jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet table per name (feed_records, transactions,
session_events, text_lines, countdown_seeds, order_ticks). Each job reads the
tables it needs and runs one of the library's plans over all of their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans import feed_demo, iteration, messages, orders, sessions, text, transactions
from eventlens.sinks.tables import append_outputs
from eventlens.sinks.topics import read_topic_folders, write_topic_folders
from eventlens.session import scratch_path
from eventlens.sources.topics import read_topics
from eventlens.tables import read_table, table_path

ORDER_TOPICS = ["orders", "order-details"]


def _feed(spark: SparkSession, data_dir: str, topics=None) -> DataFrame:
    return read_topics(spark, table_path(data_dir, "feed_records"), topics=topics)


def _order_feeds(spark, data_dir):
    return _feed(spark, data_dir, ORDER_TOPICS)


# -- order feeds ------------------------------------------------------------------

def order_detail_window_join(spark, data_dir):
    return orders.order_detail_window_join(_order_feeds(spark, data_dir))


def order_type_counts(spark, data_dir, output: str | None = None):
    return orders.order_type_counts(_order_feeds(spark, data_dir), output=output)


def order_type_counts_join_late(spark, data_dir, output: str | None = None):
    """Pairs that reach their count window too late, the job's second output: always none."""
    return orders.order_type_outputs(_order_feeds(spark, data_dir), output=output)["join late"]


def order_pairing_audit(spark, data_dir):
    return orders.order_pairing_audit(_order_feeds(spark, data_dir))


def watermark_delay_losses(spark, data_dir):
    return orders.watermark_delay_losses(_order_feeds(spark, data_dir))


def idle_source_counts(spark, data_dir):
    return orders.idle_source_counts(_order_feeds(spark, data_dir))


def tumbling_type_counts(spark, data_dir):
    return orders.tumbling_type_counts(_feed(spark, data_dir, ["order-details"]))


def tumbling_id_lists(spark, data_dir):
    return orders.tumbling_id_lists(_feed(spark, data_dir, ["order-details"]))


def assign_tumbling_windows(spark, data_dir):
    return orders.assign_tumbling_windows(_feed(spark, data_dir, ["order-details"]))


def running_watermark(spark, data_dir):
    return orders.running_watermark(_feed(spark, data_dir, ["order-details"]))


def lateness_status(spark, data_dir):
    return orders.lateness_status_table(_feed(spark, data_dir, ["order-details"]))


def order_ids_with_late(spark, data_dir, output: str | None = None):
    return orders.order_ids_with_late(_feed(spark, data_dir, ["order-details"]), output)


def order_id_list_revisions(spark, data_dir, output: str | None = None):
    return orders.order_id_list_revisions(_feed(spark, data_dir, ["order-details"]), output)


def too_late_details(spark, data_dir):
    return orders.too_late_details(_feed(spark, data_dir, ["order-details"]))


def labelled_output(spark, data_dir):
    return orders.labelled_output(_feed(spark, data_dir, ["order-details"]))


def feed_late_audit(spark, data_dir, output: str | None = None):
    return orders.feed_late_audit(_order_feeds(spark, data_dir), output=output)


def detail_word_counts(spark, data_dir):
    details = orders.valid_details(_feed(spark, data_dir, ["order-details"]), need_type=False)
    counted = text.word_counts(details.where(F.col("order_detail").isNotNull()), "order_detail")
    return counted.orderBy(F.col("n").desc(), F.col("word"))


# -- message decoding and topic reads ---------------------------------------------

def decode_json_by_name(spark, data_dir):
    return messages.decode_json_by_name(_feed(spark, data_dir, ["order-details"]))


def project_order_fields(spark, data_dir):
    return messages.project_order_fields(_feed(spark, data_dir, ["orders"]))


def decode_typed_orders(spark, data_dir):
    return messages.decode_typed_orders(_feed(spark, data_dir, ["orders"]))


def decode_typed_details(spark, data_dir):
    return messages.decode_typed_details(_feed(spark, data_dir, ["order-details"]))


def feed_quarantine(spark, data_dir):
    return messages.feed_quarantine(_feed(spark, data_dir, ORDER_TOPICS))


def paused_feed_counts(spark, data_dir):
    """Pairs per type where topics fall silent for a while and then catch up."""
    feed = read_topics(spark, table_path(data_dir, "paused_feed_records"), topics=ORDER_TOPICS)
    return orders.idle_source_counts(feed)


def decode_as_text(spark, data_dir):
    return messages.decode_as_text(_feed(spark, data_dir))


def parse_create_time(spark, data_dir):
    return messages.parse_create_time(_order_feeds(spark, data_dir))


def read_topic_earliest(spark, data_dir, topic: str = "order-details"):
    return read_topics(spark, table_path(data_dir, "feed_records"), topics=[topic])


def read_topic_from_offsets(spark, data_dir, topic: str = "order-details",
                            start_offsets=None, default_start: int = 100):
    return read_topics(spark, table_path(data_dir, "feed_records"), topics=[topic],
                       start_offsets=start_offsets, default_start=default_start)


def read_topic_pattern(spark, data_dir, pattern: str = "order-details.*"):
    return read_topics(spark, table_path(data_dir, "feed_records"), pattern=pattern)


def write_topic_messages(spark, data_dir, path: str | None = None):
    """Copy order and detail values as keyless messages to '<topic>-copy' and read back."""
    records = _order_feeds(spark, data_dir).where(F.col("value").isNotNull())
    out = records.select(F.concat(F.col("topic"), F.lit("-copy")).alias("topic"),
                         F.make_valid_utf8(F.col("value").cast("string")).alias("value"))
    target = path or scratch_path(spark, "topic-copies")
    write_topic_folders(out, target)
    return read_topic_folders(spark, target)


# -- order feed producer ------------------------------------------------------------

def encode_order_feed(spark, data_dir, output: str | None = None):
    """Publish the scheduled orders to a folder per topic; returns what was published."""
    return feed_demo.publish_order_feed(read_table(spark, data_dir, "order_ticks"), output)


def order_type_counts_from_ticks(spark, data_dir):
    return feed_demo.order_type_counts_from_ticks(read_table(spark, data_dir, "order_ticks"))


def order_ids_with_late_from_ticks(spark, data_dir):
    return feed_demo.order_ids_with_late_from_ticks(read_table(spark, data_dir, "order_ticks"))


# -- transactions ---------------------------------------------------------------------

def _txns(spark, data_dir):
    return read_table(spark, data_dir, "transactions")


def fraud_alerts(spark, data_dir, output: str | None = None, run: str | None = None):
    """Small-then-large alerts, appended to the table alerts below ``output``.

    The text files below "alert log" get one line per alert, written by the executors. A
    repeated ``run`` adds neither alerts nor lines.
    """
    output = output or scratch_path(spark, "fraud-alerts")
    alerts = append_outputs({"alerts": transactions.fraud_alerts(_txns(spark, data_dir))},
                            output, run)["alerts"]
    append_outputs({"alert log": transactions.alert_lines(alerts)}, output, run, "text")
    return alerts


def fraud_alerts_event_time(spark, data_dir):
    return transactions.fraud_alerts_event_time(_txns(spark, data_dir))


def fraud_alert_counts(spark, data_dir):
    return transactions.fraud_alert_counts(_txns(spark, data_dir))


def account_amount_sums(spark, data_dir):
    return transactions.account_amount_sums(_txns(spark, data_dir))


def account_session_totals(spark, data_dir):
    return transactions.account_session_totals(_txns(spark, data_dir))


def account_window_totals(spark, data_dir):
    return transactions.account_window_totals(_txns(spark, data_dir))


def rank_transactions_by_amount(spark, data_dir):
    return transactions.rank_transactions_by_amount(_txns(spark, data_dir))


def smallest_two_per_account(spark, data_dir):
    return transactions.smallest_two_per_account(_txns(spark, data_dir))


def split_amounts(spark, data_dir):
    return transactions.split_amounts(_txns(spark, data_dir))


def format_event_time(spark, data_dir):
    return transactions.format_event_time(_txns(spark, data_dir))


def calendar_columns(spark, data_dir):
    return transactions.calendar_columns(_txns(spark, data_dir))


def sql_table_view(spark, data_dir):
    return transactions.sql_table_view(_txns(spark, data_dir))


# -- sessions, text, iteration --------------------------------------------------------

def session_sums(spark, data_dir):
    return sessions.session_sums(read_table(spark, data_dir, "session_events"))


def session_sums_hot_key(spark, data_dir):
    """Session sums where one device sends a third of all events."""
    return sessions.session_sums(read_table(spark, data_dir, "hot_session_events"))


def word_count(spark, data_dir):
    return text.word_count(read_table(spark, data_dir, "text_lines"))


def tokenize_lines(spark, data_dir):
    return text.tokenize_lines(read_table(spark, data_dir, "text_lines"))


def top_words_per_source(spark, data_dir):
    return text.top_words_per_source(read_table(spark, data_dir, "text_lines"))


def countdown(spark, data_dir):
    return iteration.countdown(read_table(spark, data_dir, "countdown_seeds"))

"""Order-feed jobs: window join, per-type window counts and lists, late handling.

Two topics carry JSON messages: ``orders`` ({id, createTime, orderId}) and
``order-details`` ({id, createTime, orderType, orderDetail}). Event time is
createTime read as local time at UTC+8; arrival order is the broker timestamp, then
topic, partition and offset. Each job takes the topic records as a DataFrame (or a
data folder) and returns a DataFrame; times are epoch milliseconds.

Jobs with several outputs append them as tables below the folder ``output``, by default a
fresh one under the checkpoint folder, and return the rows of their main table. In a folder
that the caller names, a run is tied to the input it read: started again after a crash, it
adds what is missing, and over the same records nothing. Invalid records go to the table
``quarantine``, as received and with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.json import DETAIL_FIELDS, ORDER_FIELDS, decode_messages
from eventlens.operators.watermark import max_before, watermark_before
from eventlens.operators.windows import (LATE_ACCEPTED, ON_TIME, TOO_LATE, lateness_status,
                                         window_join, window_start_ms)
from eventlens.sinks.tables import (append_outputs, input_position, materialize,
                                    split_quarantine, write_labelled)
from eventlens.session import scratch_path

ORDERS = "orders"
DETAILS = "order-details"

# Defaults: 60 s out-of-orderness for the join inputs, 5 s join
# windows, 10 s count windows; 10 s delay, window and lateness for the late-aware lists.
JOIN_DELAY_MS = 60_000
JOIN_WINDOW_MS = 5_000
COUNT_WINDOW_MS = 10_000
LATE_DELAY_MS = 10_000
LATE_WINDOW_MS = 10_000
ALLOWED_LATENESS_MS = 10_000

ARRIVAL = ("timestamp", "partition", "offset")
ARRIVAL_BOTH = ("timestamp", "topic", "partition", "offset")


def _arrival_key():
    return F.unix_micros(F.col("timestamp"))


def decoded_details(records: DataFrame) -> DataFrame:
    """Detail records of the details topic, decoded, with ``reason`` null when valid."""
    details = records.where(F.col("topic") == DETAILS)
    return decode_messages(details, DETAIL_FIELDS).withColumn(
        "event_ms", F.unix_millis("event_time"))


def decoded_orders(records: DataFrame) -> DataFrame:
    orders = records.where(F.col("topic") == ORDERS)
    return decode_messages(orders, ORDER_FIELDS).withColumn(
        "event_ms", F.unix_millis("event_time"))


def valid_details(records: DataFrame, need_type: bool = True) -> DataFrame:
    """Valid detail records (object, id, real createTime) whose orderType is a string."""
    df = decoded_details(records).where(F.col("reason").isNull())
    if need_type:
        df = df.where(F.col("order_type").isNotNull())
    return df


def _needing(decoded: DataFrame, *texts: str) -> DataFrame:
    """Decoded records that are also invalid if one of these fields is no string."""
    return decoded.withColumn("reason", F.coalesce(
        "reason", *[F.when(F.col(c).isNull(), F.lit(f"{c} missing or not a string"))
                    for c in texts]))


def staged_details(records: DataFrame, name: str = "details") -> tuple[DataFrame, DataFrame]:
    """Decode the details topic once, quarantine invalid records with a reason.

    Records whose orderType is not a string are quarantined too, since every
    per-type job needs it. Returns (valid, quarantined), both read from a staged table.
    """
    decoded = _needing(decoded_details(records), "order_type")
    keep = ["topic", "partition", "offset", "timestamp", "id", "create_time", "order_type",
            "order_detail", "event_ms", "reason", "key", "value"]
    return split_quarantine(decoded.select(*keep), name)


# ---------------------------------------------------------------------------
# Window join and counts
# ---------------------------------------------------------------------------

def order_detail_window_join(records: DataFrame, size_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Pair every valid order with every valid detail of the same id and window."""
    orders = decoded_orders(records).where(F.col("reason").isNull()).select(
        "id", "create_time", "order_id", "event_ms")
    details = decoded_details(records).where(F.col("reason").isNull()).select(
        "id", F.col("order_type"), F.col("order_detail"), F.col("event_ms").alias("d_event_ms"))
    pairs = window_join(orders, details, ["id"], "event_ms", "d_event_ms", size_ms)
    return pairs.select("id", "create_time", "order_id", "order_type", "order_detail",
                        F.lit(1).cast("int").alias("one"), "window_start")


def staged_feeds(records: DataFrame, name: str, extra=()) -> tuple[DataFrame, DataFrame]:
    """Decode both topics once: (valid orders and details, quarantined records).

    Orders need a string orderId, details a string orderType and orderDetail.
    """
    orders = _needing(decoded_orders(records), "order_id")
    details = _needing(decoded_details(records), "order_type", "order_detail")
    cols = ["topic", "partition", "offset", "timestamp", "id", "event_ms", "reason", "key",
            "value", *extra]
    return split_quarantine(
        orders.select(*cols, F.lit(None).cast("string").alias("order_type"))
        .unionByName(details.select(*cols, "order_type")), name)


def tag_join_late(merged: DataFrame, delay_ms: int = JOIN_DELAY_MS,
                  size_ms: int = JOIN_WINDOW_MS, buckets: int | None = None,
                  arrival_order=ARRIVAL_BOTH) -> DataFrame:
    """Add ``join_late``: whether a record's join window had closed when it arrived.

    Each topic's watermark is its largest earlier event time minus the delay; the join
    watermark is the smaller of the two and exists once both topics have one. A
    record whose window ends at or before it is late.
    """
    with_max = max_before(
        merged,
        {"_max_orders": F.when(F.col("topic") == ORDERS, F.col("event_ms")),
         "_max_details": F.when(F.col("topic") == DETAILS, F.col("event_ms"))},
        list(arrival_order), _arrival_key(), buckets)
    join_wm = F.least(F.col("_max_orders"), F.col("_max_details")) - F.lit(delay_ms)
    join_wm = F.when(F.col("_max_orders").isNotNull() & F.col("_max_details").isNotNull(),
                     join_wm)
    window_end = window_start_ms(F.col("event_ms"), size_ms) + F.lit(size_ms)
    return (with_max.withColumn("join_late", F.coalesce(window_end <= join_wm, F.lit(False)))
            .drop("_max_orders", "_max_details"))


def pair_counts(kept: DataFrame, join_ms: int = JOIN_WINDOW_MS,
                count_ms: int = COUNT_WINDOW_MS) -> DataFrame:
    """Count order/detail pairs per detail type and count window without listing pairs.

    m orders and n details of one id and join window make m*n pairs, so the job
    counts each side per (id, window) first; partial aggregation shrinks a hot id
    on the map side before any shuffle, and no m*n rows are ever built.
    """
    if count_ms % join_ms:
        raise ValueError("the count window must be a multiple of the join window")
    keyed = kept.withColumn("_w", window_start_ms(F.col("event_ms"), join_ms))
    sides = (keyed.groupBy("id", "_w", "order_type")
             .agg(F.count(F.lit(1)).alias("_n")))
    per_key = Window.partitionBy("id", "_w")
    with_orders = sides.withColumn(
        "_m", F.max(F.when(F.col("order_type").isNull(), F.col("_n"))).over(per_key))
    pairs = (with_orders.where(F.col("order_type").isNotNull() & F.col("_m").isNotNull())
             .withColumn("window_start", window_start_ms(F.col("_w"), count_ms))
             .groupBy("order_type", "window_start")
             .agg(F.sum(F.col("_m") * F.col("_n")).cast("bigint").alias("pairs")))
    return pairs.select("order_type", "window_start",
                        (F.col("window_start") + F.lit(count_ms)).alias("window_end"), "pairs")


def _append(records: DataFrame, outputs: dict[str, DataFrame], output: str | None,
            name: str) -> dict[str, DataFrame]:
    if output is None:
        return append_outputs(outputs, scratch_path(records.sparkSession, name))
    return append_outputs(outputs, output, input_position(records))


LATE_PAIRS = ("id STRING, create_time STRING, order_id STRING, order_type STRING, "
              "order_detail STRING, one INT, window_start BIGINT")


def order_type_outputs(records: DataFrame, delay_ms: int = JOIN_DELAY_MS,
                       join_ms: int = JOIN_WINDOW_MS, count_ms: int = COUNT_WINDOW_MS,
                       buckets: int | None = None, arrival_order=ARRIVAL_BOTH,
                       output: str | None = None) -> dict[str, DataFrame]:
    """Join orders and details per id in 5 s windows, then count pairs per type and 10 s.

    Appends and returns the tables results, "join late", dropped and quarantine. "join late"
    is for pairs that reach the count after their count window has closed. The join emits a
    pair before the watermark passes its join window, and count windows hold whole join
    windows, so that table stays empty. Records that arrive after their join window has
    closed are never paired; they go to the table dropped.
    """
    extra = [c for c in arrival_order if c not in ARRIVAL_BOTH]
    # Decode once: the watermark reads the valid records in three passes.
    merged, invalid = staged_feeds(records, "order-feeds", extra)
    tagged = materialize(tag_join_late(merged, delay_ms, join_ms, buckets, arrival_order),
                         "join-lateness", ["join_late"])
    return _append(records, {
        "results": pair_counts(tagged.where("not join_late"), join_ms, count_ms),
        "join late": records.sparkSession.createDataFrame([], LATE_PAIRS),
        "dropped": tagged.where("join_late").drop("join_late", *extra),
        "quarantine": invalid.drop("id", "event_ms", "order_type", *extra)},
        output, "order-type-counts")


def order_type_counts(records: DataFrame, **params) -> DataFrame:
    """The table results of :func:`order_type_outputs`."""
    return order_type_outputs(records, **params)["results"]


def order_pairing_audit(records: DataFrame, delay_ms: int = JOIN_DELAY_MS,
                        size_ms: int = JOIN_WINDOW_MS, buckets: int | None = None) -> DataFrame:
    """Whether the join counted each valid order and detail, in how many pairs, or why not.

    ``outcome`` is late (dropped on arrival), paired, elsewhere (the other topic has the id,
    but dropped or in another window) or missing (it hasn't). Each side is counted per id and
    window before the counts go back to the records, so pairs are never listed.
    """
    merged, _ = staged_feeds(records, "audited-feeds")
    tagged = materialize(tag_join_late(merged, delay_ms, size_ms, buckets).select(
        "topic", "partition", "offset", "id", "join_late",
        window_start_ms(F.col("event_ms"), size_ms).alias("window_start")), "audited-lateness")
    is_order = F.col("topic") == ORDERS
    sides = tagged.groupBy("id", "window_start").agg(
        F.count_if(is_order & ~F.col("join_late")).alias("orders"),
        F.count_if(~is_order & ~F.col("join_late")).alias("details"),
        F.bool_or(is_order).alias("has_order"), F.bool_or(~is_order).alias("has_detail"))
    ids = sides.groupBy("id").agg(F.bool_or("has_order").alias("id_has_order"),
                                  F.bool_or("has_detail").alias("id_has_detail"))
    partners = sides.drop("has_order", "has_detail").join(ids, "id")
    pairs = F.when(F.col("join_late"), 0).when(is_order, F.col("details")).otherwise(F.col("orders"))
    exists = F.when(is_order, F.col("id_has_detail")).otherwise(F.col("id_has_order"))
    outcome = (F.when(F.col("join_late"), "late").when(F.col("pairs") > 0, "paired")
               .when(exists, "elsewhere").otherwise("missing"))
    return (tagged.join(partners, ["id", "window_start"])
            .withColumn("pairs", pairs.cast("bigint")).withColumn("outcome", outcome)
            .select("topic", "partition", "offset", "id", "window_start", "pairs", "outcome"))


IDLE_AFTER_MS = 120_000


def kept_with_idle_inputs(merged: DataFrame, feed_start_ms: int, delay_ms: int = JOIN_DELAY_MS,
                          size_ms: int = JOIN_WINDOW_MS, idle_ms: int = IDLE_AFTER_MS,
                          buckets: int | None = None) -> DataFrame:
    """Records whose join window is open on arrival; a silent topic holds no result back.

    A topic is idle at a record that arrives more than ``idle_ms`` after its latest earlier
    one or, if it has none, after the feed began. The join watermark is the smaller one of
    the active topics, and none while one of them has no record yet; with both idle it is
    the larger one. It never goes back, so a topic that wakes reopens no window.
    """
    arrival_ms = F.unix_millis(F.col("timestamp"))
    with_max = max_before(
        merged,
        {"_max_orders": F.when(F.col("topic") == ORDERS, F.col("event_ms")),
         "_max_details": F.when(F.col("topic") == DETAILS, F.col("event_ms")),
         "_seen_orders": F.when(F.col("topic") == ORDERS, arrival_ms),
         "_seen_details": F.when(F.col("topic") == DETAILS, arrival_ms)},
        list(ARRIVAL_BOTH), _arrival_key(), buckets)

    def active(seen: str):
        return arrival_ms - F.coalesce(F.col(seen), F.lit(feed_start_ms)) <= F.lit(idle_ms)

    wm_o = F.col("_max_orders") - F.lit(delay_ms)
    wm_d = F.col("_max_details") - F.lit(delay_ms)
    now = (F.when(active("_seen_orders") & active("_seen_details"),
                  F.when(wm_o.isNotNull() & wm_d.isNotNull(), F.least(wm_o, wm_d)))
           .when(active("_seen_orders"), wm_o).when(active("_seen_details"), wm_d)
           .otherwise(F.greatest(wm_o, wm_d)))
    marked = materialize(with_max.withColumn("_now", now).select(*merged.columns, "_now"),
                         "idle-watermarks")
    marked = max_before(marked, {"_before": F.col("_now")}, list(ARRIVAL_BOTH), _arrival_key(),
                        buckets)
    join_wm = F.greatest("_now", "_before")
    window_end = window_start_ms(F.col("event_ms"), size_ms) + F.lit(size_ms)
    return (marked.where(join_wm.isNull() | (window_end > join_wm)).drop("_now", "_before"))


def idle_source_counts(records: DataFrame, idle_ms: int = IDLE_AFTER_MS,
                       delay_ms: int = JOIN_DELAY_MS, join_ms: int = JOIN_WINDOW_MS,
                       count_ms: int = COUNT_WINDOW_MS, buckets: int | None = None) -> DataFrame:
    """The join-and-count where a topic silent for over ``idle_ms`` no longer holds the
    watermark back, so windows close on the active topic alone (and late rows of the
    silent one are dropped against it)."""
    merged, _ = staged_feeds(records, "idle-feeds")
    start = (records.where(F.col("topic").isin(ORDERS, DETAILS))
             .agg(F.min(F.unix_millis("timestamp"))).first()[0])
    kept = kept_with_idle_inputs(merged, start or 0, delay_ms, join_ms, idle_ms, buckets)
    return pair_counts(kept, join_ms, count_ms)


def tumbling_type_counts(records: DataFrame, size_ms: int = COUNT_WINDOW_MS) -> DataFrame:
    """Number of valid detail messages per order type and tumbling window."""
    details = valid_details(records)
    return (details.withColumn("window_start", window_start_ms(F.col("event_ms"), size_ms))
            .groupBy("order_type", "window_start")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("order_type", "window_start",
                    (F.col("window_start") + F.lit(size_ms)).alias("window_end"), "n"))


def _id_lists(rows: DataFrame, size_ms: int) -> DataFrame:
    """Ids per type and window in arrival order, repeats kept."""
    listed = (rows.withColumn("window_start", window_start_ms(F.col("event_ms"), size_ms))
              .groupBy("order_type", "window_start")
              .agg(F.collect_list(F.struct(*[F.col(c) for c in ARRIVAL], F.col("id")))
                   .alias("_items")))
    return listed.select(
        "order_type", "window_start",
        (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
        F.transform(F.array_sort("_items"), lambda s: s["id"]).alias("ids"),
        F.size("_items").cast("bigint").alias("n_ids"))


def tumbling_id_lists(records: DataFrame, size_ms: int = COUNT_WINDOW_MS) -> DataFrame:
    """Detail ids per order type and window, in arrival order, repeats kept.

    The list of one window is the result itself, so its size is bounded only by the
    window length; partial collection happens before the shuffle.
    """
    return _id_lists(valid_details(records), size_ms)


# ---------------------------------------------------------------------------
# Watermarks and lateness on the details topic
# ---------------------------------------------------------------------------

def assign_tumbling_windows(records: DataFrame, size_ms: int = COUNT_WINDOW_MS) -> DataFrame:
    details = valid_details(records)
    start = window_start_ms(F.col("event_ms"), size_ms)
    return details.select("partition", "offset", "event_ms", start.alias("window_start"),
                          (start + F.lit(size_ms)).alias("window_end"))


def running_watermark(records: DataFrame, delay_ms: int = LATE_DELAY_MS,
                      buckets: int | None = None) -> DataFrame:
    """The watermark in force when each valid detail arrived (null for the first)."""
    details, _ = staged_details(records, "running-watermark")
    with_wm = watermark_before(details, "event_ms", list(ARRIVAL), _arrival_key(),
                               delay_ms, buckets=buckets)
    return with_wm.select("partition", "offset", "event_ms", "watermark_ms")


def tag_lateness(details: DataFrame, delay_ms: int = LATE_DELAY_MS,
                 size_ms: int = LATE_WINDOW_MS, lateness_ms: int = ALLOWED_LATENESS_MS,
                 buckets: int | None = None) -> DataFrame:
    """Add window, watermark at arrival and status (on_time, late_accepted, too_late)."""
    with_wm = watermark_before(details, "event_ms", list(ARRIVAL), _arrival_key(),
                               delay_ms, buckets=buckets)
    start = window_start_ms(F.col("event_ms"), size_ms)
    return (with_wm.withColumn("window_start", start)
            .withColumn("window_end", start + F.lit(size_ms))
            .withColumn("status", lateness_status(F.col("window_end"), F.col("watermark_ms"),
                                                  lateness_ms)))


def tagged_details(records: DataFrame, name: str, **params) -> DataFrame:
    details, _ = staged_details(records, name)
    return tag_lateness(details, **params)


def lateness_status_table(records: DataFrame, **params) -> DataFrame:
    tagged = tagged_details(records, "lateness-status", **params)
    return tagged.select("partition", "offset", "id", "order_type", "window_start",
                         "watermark_ms", "status")


def accepted_id_lists(tagged: DataFrame, size_ms: int = LATE_WINDOW_MS) -> DataFrame:
    """Final id lists per type and window over on-time and late-accepted records."""
    accepted = tagged.where(F.col("status").isin(ON_TIME, LATE_ACCEPTED))
    return _id_lists(accepted, size_ms)


def order_ids_with_late(records: DataFrame, output: str | None = None, **params) -> DataFrame:
    """Per-type id lists per window, with the ids that came late but in time.

    Appends the tables results, late (the records past the allowed lateness, unchanged)
    and quarantine.
    """
    details, invalid = staged_details(records, "ids-with-late")
    tagged = materialize(tag_lateness(details, **params), "details-by-status", ["status"])
    return _append(
        records,
        {"results": accepted_id_lists(tagged, params.get("size_ms", LATE_WINDOW_MS)),
         "late": too_late_rows(tagged),
         "quarantine": invalid.select("topic", "partition", "offset", "timestamp", "reason",
                                      "key", "value")},
        output, "order-ids-with-late")["results"]


def too_late_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("status") == TOO_LATE).select(
        "partition", "offset", F.col("timestamp").alias("arrival"), "id", "create_time",
        "order_type", "order_detail")


def too_late_details(records: DataFrame, **params) -> DataFrame:
    """Detail records past their window's allowed lateness, unchanged."""
    return too_late_rows(tagged_details(records, "too-late", **params))


def id_list_revisions(tagged: DataFrame, size_ms: int = LATE_WINDOW_MS) -> DataFrame:
    """Every emitted list: revision 0 for on-time ids, one more per late-accepted record.

    All on-time records of a window arrive before its first late-accepted one (the
    watermark never goes back), so revision k lists the on-time ids followed by the
    first k late ids. The on-time lists are built once per window; only the rare
    late rows run through an ordered window, then pick up their window's base list.
    """
    arrival = [F.col(c) for c in ARRIVAL]
    base = (tagged.where(F.col("status") == ON_TIME)
            .groupBy("order_type", "window_start")
            .agg(F.collect_list(F.struct(*arrival, F.col("id"))).alias("_items")))
    base = base.select("order_type", "window_start",
                       F.transform(F.array_sort("_items"), lambda s: s["id"]).alias("_base"))
    late = tagged.where(F.col("status") == LATE_ACCEPTED)
    in_window = Window.partitionBy("order_type", "window_start").orderBy(*arrival)
    late = (late.withColumn("_k", F.row_number().over(in_window))
            .withColumn("_late_ids", F.collect_list("id").over(
                in_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .select("order_type", "window_start", "_k", "_late_ids"))
    joined = late.join(base, ["order_type", "window_start"], "left")
    first = (base.select("order_type", "window_start", F.lit(0).alias("revision"),
                         F.col("_base").alias("ids")))
    revised = joined.where(F.col("_k").isNotNull()).select(
        "order_type", "window_start",
        (F.col("_k") - F.when(F.col("_base").isNull(), 1).otherwise(0)).cast("int")
        .alias("revision"),
        F.concat(F.coalesce(F.col("_base"), F.array().cast("array<string>")),
                 F.col("_late_ids")).alias("ids"))
    out = first.unionByName(revised)
    return out.select("order_type", "window_start",
                      (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                      "revision", "ids", F.size("ids").cast("bigint").alias("n_ids"))


def order_id_list_revisions(records: DataFrame, output: str | None = None,
                            **params) -> DataFrame:
    """Every list as it was emitted, appended to the table revisions; none is taken back."""
    revisions = id_list_revisions(tagged_details(records, "id-revisions", **params),
                                  params.get("size_ms", LATE_WINDOW_MS))
    return _append(records, {"revisions": revisions}, output, "order-id-lists")["revisions"]


def labelled_results(tagged: DataFrame, size_ms: int = LATE_WINDOW_MS) -> DataFrame:
    """Results labelled 'count' and per-window too-late counts labelled 'late'."""
    counts = accepted_id_lists(tagged, size_ms).select(
        F.lit("count").alias("label"), "order_type", "window_start",
        F.col("n_ids").alias("id_count"))
    late = (tagged.where(F.col("status") == TOO_LATE)
            .groupBy("order_type", "window_start")
            .agg(F.count(F.lit(1)).alias("id_count"))
            .select(F.lit("late").alias("label"), "order_type", "window_start", "id_count"))
    return counts.unionByName(late)


def labelled_output(records: DataFrame, path: str | None = None, **params) -> DataFrame:
    """Write results and too-late counts into one output partitioned by label."""
    size_ms = params.get("size_ms", LATE_WINDOW_MS)
    tagged = tagged_details(records, "labelled", **params)
    out = labelled_results(tagged, size_ms)
    target = path or scratch_path(records.sparkSession, "labelled-output")
    written = write_labelled(out, target)
    return written.select("label", "order_type", "window_start", "id_count")


def _with_own_maximum(records: DataFrame, name: str, buckets: int | None) -> DataFrame:
    """Valid records of both topics with ``own_max``, their topic's largest earlier event time.

    Both topics go through one pass: a per-topic maximum is carried as two columns over the
    merged arrival order.
    """
    base = ["topic", "partition", "offset", "timestamp", "id", "create_time", "event_ms"]
    merged = materialize(
        decoded_orders(records).where(F.col("reason").isNull()).select(*base)
        .unionByName(decoded_details(records).where(F.col("reason").isNull()).select(*base)), name)
    with_max = max_before(
        merged,
        {"_max_orders": F.when(F.col("topic") == ORDERS, F.col("event_ms")),
         "_max_details": F.when(F.col("topic") == DETAILS, F.col("event_ms"))},
        list(ARRIVAL_BOTH), _arrival_key(), buckets)
    return with_max.select(*base, F.when(F.col("topic") == ORDERS, F.col("_max_orders"))
                           .otherwise(F.col("_max_details")).alias("own_max"))


def feed_late_audit(records: DataFrame, delay_ms: int = JOIN_DELAY_MS,
                    size_ms: int = JOIN_WINDOW_MS, buckets: int | None = None,
                    output: str | None = None) -> DataFrame:
    """Records of each join input that arrive after their window closed (zero lateness).

    They are appended to the table late, the second output beside the join itself. Each topic
    is audited alone against its own watermark.
    """
    window_end = window_start_ms(F.col("event_ms"), size_ms) + F.lit(size_ms)
    late = (_with_own_maximum(records, "audit-feeds", buckets)
            .where(window_end <= F.col("own_max") - F.lit(delay_ms))
            .select("topic", "partition", "offset", F.col("timestamp").alias("arrival"), "id",
                    "create_time"))
    return _append(records, {"late": late}, output, "feed-late-audit")["late"]


def watermark_delay_losses(records: DataFrame, size_ms: int = JOIN_WINDOW_MS,
                           buckets: int | None = None) -> DataFrame:
    """How many records of each topic need which watermark delay, in seconds, to be in time.

    A record is late once its window ends at or before the largest earlier event time minus
    the delay. ``records`` need exactly ``delay_s``; ``late_records`` need more, so that many
    are lost with this delay. The sums run over the few distinct delays, not over records.
    """
    behind = F.col("own_max") - window_start_ms(F.col("event_ms"), size_ms) - F.lit(size_ms)
    needed = F.when(behind >= 0, F.floor(behind / 1000) + 1).otherwise(0).cast("bigint")
    counts = (_with_own_maximum(records, "delay-feeds", buckets)
              .groupBy("topic", needed.alias("delay_s")).agg(F.count(F.lit(1)).alias("records")))
    longer = (Window.partitionBy("topic").orderBy(F.desc("delay_s"))
              .rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn("late_records", F.coalesce(F.sum("records").over(longer), F.lit(0))
                             .cast("bigint"))

"""Card-transaction jobs: the small-then-large fraud rule, per-account totals and ranks.

Transactions are ``txn_id, account_id, amount, ts, received_at``. ``ts`` is when a
transaction happened and ``received_at`` when it arrived. Rows may repeat (exact
copies, or redeliveries with a later ``received_at``); every row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import (DEFAULT_OFFSET, epoch_seconds, format_local_time,
                                      local_date, month_before)
from eventlens.operators.ranking import rank_desc, top_n_per_group
from eventlens.operators.sequences import gap_sessions, with_previous
from eventlens.operators.watermark import ROWS_PER_BUCKET

# Alert rule defaults: a transaction below 1.00 directly followed, within one
# minute, by one above 500.00 raises an alert.
SMALL_AMOUNT = 1.00
LARGE_AMOUNT = 500.00
FLAG_EXPIRY_S = 60

US = 1_000_000


def small_then_large(txns: DataFrame, clock: str = "received_at",
                     order: tuple[str, ...] = ("received_at", "txn_id"),
                     small: float = SMALL_AMOUNT, large: float = LARGE_AMOUNT,
                     expiry_s: int = FLAG_EXPIRY_S,
                     hot_rows: int = ROWS_PER_BUCKET) -> DataFrame:
    """Alerts of the small-then-large rule, per account, in the given row order.

    Per account, in ``order``: a flagged account alerts on an amount above ``large``;
    any row clears the flag; an amount below ``small`` sets it. A flag expires for
    rows ``expiry_s`` or more after it was set on ``clock``. So a row alerts exactly
    when its amount is above ``large``, its direct predecessor's is below ``small``,
    and the predecessor is less than ``expiry_s`` earlier: a lag, with no state
    machine. An account with more than ``hot_rows`` rows is spread over many tasks.
    """
    t = F.unix_micros(F.col(clock))
    lagged = with_previous(txns, ["account_id"], t, [F.col(c) for c in order],
                           ["txn_id", "amount"], hot_rows)
    alert = ((F.col("amount") > F.lit(large)) & (F.col("_prev.amount") < F.lit(small))
             & (F.col("_t") - F.col("_prev._t") < F.lit(expiry_s * US)))
    return lagged.where(alert).select(
        "account_id", "txn_id", "received_at", F.col("_prev.txn_id").alias("flag_txn_id"),
        "amount")


def fraud_alerts(txns: DataFrame, **params) -> DataFrame:
    """The rule on arrival order and arrival time (received_at, then txn_id)."""
    return small_then_large(txns, "received_at", ("received_at", "txn_id"), **params)


def alert_lines(alerts: DataFrame) -> DataFrame:
    """One log line per alert."""
    return alerts.select(F.format_string(
        "%s WARN alert account=%d transaction=%d flagged_by=%d amount=%.2f",
        F.col("received_at").cast("string"), "account_id", "txn_id", "flag_txn_id", "amount")
        .alias("value"))


def fraud_alerts_event_time(txns: DataFrame, **params) -> DataFrame:
    """The rule replayed on transaction time: order (ts, txn_id, received_at), clock ts."""
    return small_then_large(txns, "ts", ("ts", "txn_id", "received_at"), **params)


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per account: count, summed large amounts, first and last alert time."""
    return alerts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("amount").alias("alert_amount"),
        F.min("received_at").alias("first_alert_at"), F.max("received_at").alias("last_alert_at"))


def fraud_alert_counts(txns: DataFrame, **params) -> DataFrame:
    return alert_counts(fraud_alerts(txns, **params))


def account_amount_sums(txns: DataFrame) -> DataFrame:
    """Per account: summed amount, row count, and the first-arriving row's id and time.

    One aggregation with map-side partial results, so a hot account costs one
    partial row per map task before the shuffle.
    """
    first = F.min_by(F.struct("txn_id", "ts"), F.struct("received_at", "txn_id"))
    agg = txns.groupBy("account_id").agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("n_rows"),
        first.alias("_first"))
    return agg.select("account_id", "total_amount", "n_rows",
                      F.col("_first.txn_id").alias("first_txn_id"),
                      F.col("_first.ts").alias("first_ts"))


def account_session_totals(txns: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Per account, sum amounts over sessions of transaction time split by ``gap_s``."""
    t = F.unix_micros(F.col("ts"))
    labelled = gap_sessions(txns, ["account_id"], t, [F.col("ts"), F.col("txn_id")],
                            gap_s * US, out="_start_us")
    sessions = labelled.groupBy("account_id", "_start_us").agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("n_rows"),
        F.max("ts").alias("_last"))
    return sessions.select(
        "account_id", F.timestamp_micros("_start_us").alias("session_start"),
        (F.col("_last") + F.expr(f"INTERVAL {int(gap_s)} SECONDS")).alias("session_end"),
        "total_amount", "n_rows")


def account_window_totals(txns: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per account, sum amounts in epoch-aligned tumbling windows of transaction time."""
    agg = txns.groupBy("account_id", F.window("ts", size).alias("w")).agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("n_rows"))
    return agg.select("account_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "total_amount", "n_rows")


def rank_transactions_by_amount(txns: DataFrame) -> DataFrame:
    """Every row with rank = 1 + rows with a larger amount; nulls last; sorted by rank."""
    ranked = rank_desc(txns, "amount", "rank")
    return ranked.select("txn_id", "account_id", "amount", "ts", "received_at", "rank").orderBy(
        "rank", "txn_id", "received_at")


def smallest_two_per_account(txns: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` smallest non-null amounts of each account (by amount, txn_id, received_at)."""
    kept = top_n_per_group(txns.where(F.col("amount").isNotNull()), ["account_id"],
                           [F.col("amount"), F.col("txn_id"), F.col("received_at")], n, "pos")
    return kept.select("account_id", "pos", "txn_id", "amount", "received_at")


def split_by(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Two complementary outputs: rows where the predicate holds, and all others.

    The second side keeps rows where the predicate is false or null, so no row is lost.
    """
    holds = F.coalesce(predicate, F.lit(False))
    return df.where(holds), df.where(~holds)


def split_amounts(txns: DataFrame) -> DataFrame:
    """Every row tagged 'positive' (amount > 0) or 'rest' (<= 0 or null)."""
    side = F.when(F.coalesce(F.col("amount") > 0, F.lit(False)), F.lit("positive")).otherwise(
        F.lit("rest"))
    return txns.select("txn_id", "account_id", "amount", "ts", "received_at",
                       side.alias("side"))


def format_event_time(txns: DataFrame, offset: str = DEFAULT_OFFSET) -> DataFrame:
    return txns.select("txn_id", "received_at",
                       format_local_time(F.col("ts"), offset).alias("ts_text"))


def calendar_columns(txns: DataFrame, offset: str = DEFAULT_OFFSET) -> DataFrame:
    day = local_date(F.col("ts"), offset)
    return txns.select("txn_id", epoch_seconds(F.col("ts")).alias("epoch_s"),
                       day.alias("local_date"), month_before(day).alias("month_before"))


def sql_table_view(txns: DataFrame, view: str = "transactions") -> DataFrame:
    """Register the rows as a named table and answer per-account totals in SQL."""
    txns.createOrReplaceTempView(view)
    return txns.sparkSession.sql(
        f"SELECT account_id, count(*) AS n_rows, sum(amount) AS total_amount "
        f"FROM {view} GROUP BY account_id")

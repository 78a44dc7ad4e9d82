"""Keyed stateful stream jobs: fraud flags per account, sessions, the countdown loop."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import (DoubleType, LongType, StructField, StructType, TimestampType)

from eventlens.plans.iteration import countdown
from eventlens.plans.transactions import FLAG_EXPIRY_S, LARGE_AMOUNT, SMALL_AMOUNT
from eventlens.sources.replay import END_COL, END_OF_TIME_MS
from eventlens.streaming.runner import BatchTables

ALERT_SCHEMA = StructType([
    StructField("account_id", LongType()), StructField("txn_id", LongType()),
    StructField("received_at", TimestampType()), StructField("flag_txn_id", LongType()),
    StructField("amount", DoubleType()),
])
ALERT_COLUMNS = ALERT_SCHEMA.names
# The flags that accounts carry between micro-batches: the flagging rows and their times.
FLAG_STATE = "account_id ARRAY<BIGINT>, txn_id ARRAY<BIGINT>, us ARRAY<BIGINT>"
FLAG_COLUMNS = ["account_id", "txn_id", "us"]
# A state function is called for a group of accounts or devices, since a call costs about as
# much as some thousand rows.
ROWS_PER_CALL = 50_000


def group_of(column: str, groups: int) -> Column:
    """One of so many groups of the values of a column."""
    return F.pmod(F.xxhash64(column), F.lit(groups)).cast("int")


def run_flags(rows: pd.DataFrame, flags: pd.DataFrame, small: float, large: float
              ) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Large rows directly after a small one of their account, and the flags after all rows.

    ``flags`` are the accounts' small rows that came last before these. The large rows carry
    flag_txn_id and flag_us, the flag they met.
    """
    rows = pd.concat([flags.assign(known=False, small=True, large=False), pd.DataFrame({
        "account_id": rows["account_id"], "txn_id": rows["txn_id"],
        "us": rows["received_at"].astype("datetime64[us]").astype("int64"), "known": True,
        "small": rows["amount"] < small, "large": rows["amount"] > large}).join(
            rows.drop(columns=["account_id", "txn_id"]))], ignore_index=True)
    rows = rows.sort_values(["account_id", "known", "us", "txn_id"], kind="stable", ignore_index=True)
    account, is_small = rows["account_id"].to_numpy(), rows["small"].to_numpy(bool)
    same = account[1:] == account[:-1]
    met = np.flatnonzero(same & is_small[:-1] & rows["large"].to_numpy(bool)[1:])
    found = rows.iloc[met + 1].assign(flag_txn_id=rows["txn_id"].to_numpy()[met],
                                      flag_us=rows["us"].to_numpy()[met])
    last = np.r_[~same, True] if len(rows) else np.zeros(0, bool)
    return found, rows[last & is_small]


def flag_alerts(small: float = SMALL_AMOUNT, large: float = LARGE_AMOUNT,
                expiry_s: int = FLAG_EXPIRY_S):
    """State function for ``applyInPandasWithState`` keyed by a group of accounts and part of time.

    The rows of each account in one micro-batch are taken by (received_at, txn_id): a row
    alerts when the account is flagged (by the state carried in, or by the row directly
    before it), the flag is younger than the expiry, and the amount is large. Only an
    account's last row decides the flag carried out. Rows with ``context`` belong to the part
    before and raise no alert here.
    """
    expiry_us = expiry_s * 1_000_000

    def run(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        carried = state.get if state.exists else ([], [], [])
        flags = pd.DataFrame(dict(zip(FLAG_COLUMNS, carried)), dtype="int64")
        rows = pd.concat(list(chunks), ignore_index=True)
        latest = int(rows["received_at"].max().value // 1000)
        found, flags = run_flags(rows, flags, small, large)
        flags = flags[flags["us"] > latest - expiry_us]  # later rows find the others expired
        if len(flags):
            state.update(tuple(flags[c].tolist() for c in FLAG_COLUMNS))
            state.setTimeoutTimestamp(max(latest // 1000 + expiry_s * 1000,
                                          state.getCurrentWatermarkMs() + 1))
        elif state.exists:
            state.remove()
        young = found["us"] - found["flag_us"] < expiry_us
        yield found.loc[young & ~found["context"].astype(bool), ALERT_COLUMNS]

    return run


PART_S = 600


def part_of(at: Column, part_s: int = PART_S) -> Column:
    return F.floor(F.unix_micros(at) / (part_s * 1_000_000))


def fraud_alert_stream(txns: DataFrame, groups: int = 1, part_s: int = PART_S,
                       expiry_s: int = FLAG_EXPIRY_S) -> DataFrame:
    """The alerts of a transaction stream; flags live in Spark's state store until they expire.

    No task holds a whole account: time is cut into parts of ``part_s`` seconds, and the
    accounts into ``groups``. A flag outlives its part by less than ``expiry_s``, so the rows of
    that last stretch go to the next part too, as context. Batches must come in order of
    received_at.
    """
    own = part_of(F.col("received_at"), part_s)
    following = part_of(F.col("received_at") + F.make_dt_interval(secs=F.lit(expiry_s)), part_s)
    rows = (txns.select("account_id", "txn_id", "amount", "received_at")
            .withWatermark("received_at", f"{expiry_s} seconds")
            .withColumn("part", F.explode(F.array_distinct(F.array(own, following))))
            .withColumn("context", F.col("part") != own)
            .withColumn("accounts", group_of("account_id", groups)))
    return (rows.groupBy("accounts", "part")
            .applyInPandasWithState(flag_alerts(expiry_s=expiry_s), ALERT_SCHEMA, FLAG_STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout))


# -- sessions with a trailing watermark --------------------------------------------------

SESSIONS = ("session_key STRING, session_start BIGINT, session_end BIGINT, total BIGINT, "
            "events BIGINT, first_ts_ms BIGINT")
# A session so far: its device, its first and last time, the sum and number of its non-null
# counts, its rows, and the smallest seq with that row's time.
SESSION_NUMBERS = ["start", "last", "total", "numbers", "events", "first_seq", "first_ts_ms"]
OPEN_SESSION = ["session_key", *SESSION_NUMBERS]


def merged_sessions(parts: pd.DataFrame, gap_ms: int) -> pd.DataFrame:
    """Join sessions, or single events, of one device that lie at most ``gap_ms`` apart."""
    parts = parts.assign(device=parts["session_key"].factorize()[0])
    parts = parts.sort_values(["device", "start"], kind="stable", ignore_index=True)
    reach = parts.groupby("device")["last"].cummax().shift(fill_value=0)
    opens = (parts["device"].diff() != 0) | (parts["start"] > reach + gap_ms)
    groups = parts.groupby(opens.cumsum().to_numpy())
    whole = groups.agg({"session_key": "first", "start": "min", "last": "max", "total": "sum",
                        "numbers": "sum", "events": "sum", "first_seq": "min"})
    first = parts["first_ts_ms"].to_numpy()[groups["first_seq"].idxmin().to_numpy()]
    return whole.assign(first_ts_ms=first)[OPEN_SESSION]


class SessionSums(StatefulProcessor):
    """Per group of devices, the open sessions as list state; a timer closes the earliest one.

    Rows merge into the sessions chunk by chunk, so memory grows with the sessions of a
    micro-batch and not with its rows.
    """

    def __init__(self, gap_ms: int):
        self.gap_ms = gap_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getListState(
            "open", "session_key STRING, " + ", ".join(f"{c} BIGINT" for c in SESSION_NUMBERS))

    def _close(self, sessions: pd.DataFrame, watermark_ms: int) -> pd.DataFrame:
        """Keep what rows after the watermark can still reach, and return the other sessions."""
        done = sessions["last"] + self.gap_ms <= watermark_ms
        still_open = sessions[~done]
        if len(still_open):
            self.open.put(list(zip(*(still_open[c].tolist() for c in OPEN_SESSION))))
            self.handle.registerTimer(int(still_open["last"].min()) + self.gap_ms)
        else:
            self.open.clear()
        closed = sessions[done]
        return pd.DataFrame({
            "session_key": closed["session_key"], "session_start": closed["start"],
            "session_end": closed["last"] + self.gap_ms,
            "total": closed["total"].astype("Int64").where(closed["numbers"] > 0),
            "events": closed["events"], "first_ts_ms": closed["first_ts_ms"]})

    def _kept(self) -> pd.DataFrame:
        kept = pd.DataFrame(list(self.open.get()), columns=OPEN_SESSION)
        return kept.astype(dict.fromkeys(SESSION_NUMBERS, "int64"))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        sessions = self._kept()
        for chunk in rows:
            chunk = chunk[~chunk["is_end"]]
            events = pd.DataFrame({
                "session_key": chunk["session_key"], "start": chunk["ts_ms"], "last": chunk["ts_ms"],
                "total": chunk["n"].fillna(0), "numbers": chunk["n"].notna(), "events": 1,
                "first_seq": chunk["seq"], "first_ts_ms": chunk["ts_ms"]}).astype(
                    dict.fromkeys(SESSION_NUMBERS, "int64"))
            if len(events):
                sessions = merged_sessions(pd.concat([sessions, events]), self.gap_ms)
        # Later rows are younger than any row here less the gap, so most sessions are final now.
        final_ms = int(sessions["last"].max()) - self.gap_ms if len(sessions) else 0
        yield self._close(sessions, max(timerValues.getCurrentWatermarkInMs(), final_ms))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self._close(self._kept(), timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def session_sum_stream(events: DataFrame, gap_ms: int, groups: int = 1) -> DataFrame:
    """Sums per device and session, appended once a session is closed.

    A row is late when the gap after it ends at or before the largest earlier event time.
    That is what a watermark with the gap as its delay drops. Devices share state in so many
    ``groups``.
    """
    ts_ms = F.when(F.col(END_COL), F.lit(END_OF_TIME_MS)).otherwise(F.col("ts_ms"))
    return (events.select("seq", "session_key", "ts_ms", "n", F.col(END_COL).alias("is_end"),
                          F.timestamp_millis(ts_ms).alias("event_time"),
                          group_of("session_key", groups).alias("devices"))
            .withWatermark("event_time", f"{gap_ms} milliseconds").groupBy("devices")
            .transformWithStateInPandas(SessionSums(gap_ms), SESSIONS, "Append", "EventTime"))


# -- countdown inside a stream -------------------------------------------------------------

COUNTDOWN_ROWS = "seed_id BIGINT, final_value BIGINT, steps BIGINT"


def countdown_batch(tables: BatchTables):
    """foreachBatch body: loop every seed of the batch to its end, write its exit value."""

    def process(batch: DataFrame, batch_id: int) -> None:
        seeds = batch.where(~F.col("_end")).select("seed_id", "v")
        tables.write(batch_id, {"out": countdown(seeds)})

    return process


# -- the alert rule with processing-time timers -------------------------------------------

class FlagWithTimer(StatefulProcessor):
    """Per group of accounts: their flags in one value, and processing-time timers that clear them.

    Rows of one account in one micro-batch are taken by (received_at, txn_id). A flagged
    account alerts on an amount above ``large``; any row clears the flag; an amount below
    ``small`` sets the flag and a timer ``expiry_s`` of processing time ahead, which the flags
    of one micro-batch share. An expiring timer clears those flags and emits nothing. This is
    the live-feed form: the clock is the micro-batch's processing time, so a fast replay
    rarely lets a timer expire.
    """

    def __init__(self, small: float = SMALL_AMOUNT, large: float = LARGE_AMOUNT,
                 expiry_s: int = FLAG_EXPIRY_S):
        self.small, self.large, self.expiry_ms = small, large, expiry_s * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.flags = handle.getValueState("flags", f"{FLAG_STATE}, expires_ms ARRAY<BIGINT>")

    def _kept(self) -> pd.DataFrame:
        kept = self.flags.get() if self.flags.exists() else ([], [], [], [])
        return pd.DataFrame(dict(zip([*FLAG_COLUMNS, "expires_ms"], kept)), dtype="int64")

    def _keep(self, flags: pd.DataFrame) -> None:
        if len(flags):
            self.flags.update(tuple(flags[c].tolist() for c in [*FLAG_COLUMNS, "expires_ms"]))
        else:
            self.flags.clear()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        expires_ms = timerValues.getCurrentProcessingTimeInMs() + self.expiry_ms
        batch = pd.concat(list(rows), ignore_index=True).assign(expires_ms=expires_ms)
        found, flags = run_flags(batch, self._kept(), self.small, self.large)
        self._keep(flags)
        if flags["known"].any():
            self.handle.registerTimer(expires_ms)
        yield found[ALERT_COLUMNS]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        flags = self._kept()
        self._keep(flags[flags["expires_ms"] > expiredTimerInfo.getExpiryTimeInMs()])
        yield pd.DataFrame([], columns=ALERT_COLUMNS)

    def close(self) -> None:
        pass


def timed_alert_stream(txns: DataFrame, groups: int = 1) -> DataFrame:
    """Alerts of a live transaction stream with processing-time flag expiry, by groups of accounts."""
    return (txns.select("account_id", "txn_id", "amount", "received_at",
                        group_of("account_id", groups).alias("accounts"))
            .groupBy("accounts")
            .transformWithStateInPandas(FlagWithTimer(), ALERT_SCHEMA, "Append", "ProcessingTime"))

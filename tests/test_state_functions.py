"""State functions of the streams, called with the rows of many keys at once."""

from __future__ import annotations

from types import SimpleNamespace

import pandas as pd
import pyarrow as pa

from eventlens.streaming import keyed, landing


def _txns(*rows):
    """Made-up transactions: account, id, amount and second of arrival."""
    df = pd.DataFrame(rows, columns=["account_id", "txn_id", "amount", "s"])
    return df.assign(received_at=pd.Timestamp("2024-06-01") + pd.to_timedelta(df.pop("s"), "s"))


def test_flags_of_many_accounts_stay_apart():
    none = pd.DataFrame(columns=keyed.FLAG_COLUMNS, dtype="int64")
    found, flags = keyed.run_flags(_txns(
        (1, 10, 0.5, 0), (2, 11, 900.0, 1), (1, 12, 900.0, 2), (2, 13, 0.5, 3), (3, 14, None, 4)), none, 1.0, 500.0)
    assert found[["account_id", "txn_id", "flag_txn_id"]].values.tolist() == [[1, 12, 10]]
    found, flags = keyed.run_flags(_txns((3, 15, 900.0, 5), (2, 16, 900.0, 6)), flags, 1.0, 500.0)
    assert found[["account_id", "txn_id", "flag_txn_id"]].values.tolist() == [[2, 16, 13]]
    assert not len(flags)


def test_one_call_raises_the_alerts_of_all_its_accounts():
    kept = SimpleNamespace(hasTimedOut=False, exists=False, setTimeoutTimestamp=lambda ms: None,
                           getCurrentWatermarkMs=lambda: 0)
    kept.update = lambda value: vars(kept).update(get=value, exists=True)
    kept.remove = lambda: vars(kept).update(exists=False)
    run = keyed.flag_alerts()
    first = _txns((1, 10, 0.5, 0), (2, 11, 0.5, 50), (3, 12, 0.5, 51), (3, 13, 501.0, 52))
    alerts = pd.concat(run((0, 0), iter([first.assign(context=False)]), kept))
    assert alerts["txn_id"].tolist() == [13]
    later = _txns((1, 14, 501.0, 60), (2, 15, 501.0, 61))  # account 1's flag is 60 s old
    alerts = pd.concat(run((0, 0), iter([later.assign(context=False)]), kept))
    assert alerts[["txn_id", "flag_txn_id"]].values.tolist() == [[15, 11]]


def test_sessions_of_many_devices_merge_apart():
    events = pd.DataFrame([("b", 10, 4), ("a", 12, 3), ("a", 9, 2), ("b", 14, 1), ("a", 16, 0)],
                          columns=["session_key", "start", "first_seq"])
    events = events.assign(last=events["start"], first_ts_ms=events["start"], total=1, numbers=1, events=1)
    merged = keyed.merged_sessions(events, 3)
    assert sorted(merged[["session_key", "start", "last", "events", "first_ts_ms"]].values.tolist()) == [
        ["a", 9, 12, 2, 9], ["a", 16, 16, 1, 16], ["b", 10, 10, 1, 10], ["b", 14, 14, 1, 14]]


def test_first_deliveries_of_many_messages():
    rows = [(b"x", 5, "orders", 0, 1), (b"y", 4, "orders", 0, 2), (b"x", 3, "orders", 1, 9), (b"x", 3, "orders", 0, 8)]
    names = ["message", "arrival", "topic", "partition", "offset"]
    batches = [pa.record_batch([pa.array(c) for c in zip(*part)], names) for part in (rows[:2], rows[2:])]
    found = pa.Table.from_batches(landing.first_deliveries(iter(batches))).to_pylist()
    assert [(r["message"], r["offset"]) for r in found] == [(b"x", 8), (b"y", 2)]

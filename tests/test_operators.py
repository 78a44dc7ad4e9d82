"""Operators on small rows built here, against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.functions.json import decode_messages
from eventlens.operators.iteration import iterate_until
from eventlens.functions.time import format_local_time, parse_local_time_ms
from eventlens.operators.sequences import gap_sessions, with_parts
from eventlens.plans import iteration, text, transactions
from eventlens.plans.sessions import session_sums

T0 = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def _txn_rows(spec):
    """(account, amount, second) triples; ids follow the list order."""
    return [(i + 1, acct, None if amount is None else float(amount),
             T0 + dt.timedelta(seconds=sec), T0 + dt.timedelta(seconds=sec))
            for i, (acct, amount, sec) in enumerate(spec)]


def _state_machine(rows, small=1.0, large=500.0, expiry=60.0):
    """The rule as written, row by row: alert, clear, set."""
    alerts, flags = [], {}
    for txn_id, acct, amount, _, received in sorted(rows, key=lambda r: (r[4], r[0])):
        flag = flags.get(acct)
        if flag and (received - flag[1]).total_seconds() >= expiry:
            flag = None
        if flag and amount is not None and amount > large:
            alerts.append((acct, txn_id, flag[0]))
        flags[acct] = None
        if amount is not None and amount < small:
            flags[acct] = (txn_id, received)
    return sorted(alerts)


SCHEMA = "txn_id BIGINT, account_id BIGINT, amount DOUBLE, ts TIMESTAMP, received_at TIMESTAMP"


def test_fraud_rule_cases(spark):
    spec = [
        (1, 0.5, 0), (1, 600, 10),                    # the basic pattern
        (2, 0.5, 0), (2, 20, 5), (2, 600, 10),        # a middle row clears the flag
        (3, 0.5, 0), (3, 600, 61),                    # expired
        (4, 0.5, 0), (4, 0.5, 50), (4, 600, 100),     # a second small amount restarts
        (5, 1.0, 0), (5, 600, 1),                     # small is strict
        (6, 0.5, 0), (6, 500, 1),                     # large is strict
        (7, 0.5, 0), (7, 600, 1), (7, 700, 2),        # a flag is used once
        (8, -5, 0), (8, 600, 1), (8, 0, 2), (8, 600, 3),
        (9, 600, 1),
        (10, 0.5, 0), (10, 600, 60),                  # exactly 60 s: expired
        (11, 0.5, 0), (11, None, 1), (11, 600, 2),    # a null amount clears
        (12, 0.5, 3599), (12, 600, 3601),             # across an hour bucket edge
    ]
    rows = _txn_rows(spec)
    got = transactions.fraud_alerts(spark.createDataFrame(rows, SCHEMA)).select(
        "account_id", "txn_id", "flag_txn_id").collect()
    assert sorted(tuple(r) for r in got) == _state_machine(rows)
    assert {r[0] for r in got} == {1, 4, 7, 8, 12}


def test_fraud_rule_random_hot_account(spark):
    rnd = random.Random(7)
    spec = []
    for i in range(3000):
        acct = 1 if rnd.random() < 0.4 else rnd.randint(2, 40)   # one hot account
        amount = rnd.choice([0.5, 0.0, -1.0, 1.0, 20.0, 500.0, 600.0, None])
        spec.append((acct, amount, rnd.randint(0, 4 * 3600)))
    rows = _txn_rows(spec)
    df = spark.createDataFrame(rows, SCHEMA)
    # A low limit cuts the hot account into many parts.
    got = transactions.small_then_large(df, hot_rows=70).select(
        "account_id", "txn_id", "flag_txn_id").collect()
    assert sorted(tuple(r) for r in got) == _state_machine(rows)


def test_sessions_fixture(spark):
    rows = [(1, "a", 1, 1), (2, "b", 1, 1), (3, "b", 3, 1), (4, "b", 5, 1), (5, "c", 6, 1),
            (6, "a", 10, 1), (7, "c", 11, 1), (8, "d", 1, 1), (9, "d", 4, 1), (10, "d", 8, None)]
    df = spark.createDataFrame(rows, "seq BIGINT, session_key STRING, ts_ms BIGINT, n INT")
    got = sorted(tuple(r) for r in session_sums(df).collect())
    assert got == [("a", 1, 4, 1, 1, 1), ("a", 10, 13, 1, 1, 10), ("b", 1, 8, 3, 3, 1),
                   ("c", 6, 9, 1, 1, 6), ("c", 11, 14, 1, 1, 11), ("d", 1, 7, 2, 2, 1),
                   ("d", 8, 11, None, 1, 8)]


def test_bucketed_sessions_equal_plain_sessions(spark):
    rnd = random.Random(3)
    rows, t = [], 0
    for seq in range(4000):
        t += rnd.choice([1, 2, 3, 3, 4, 9])
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(1, 9)}"
        rows.append((seq, key, t + rnd.randint(-5, 5)))
    df = spark.createDataFrame(rows, "seq BIGINT, k STRING, t BIGINT")
    labelled = gap_sessions(df, ["k"], F.col("t"), [F.col("t"), F.col("seq")], 3, "start",
                            hot_rows=250)
    w = Window.partitionBy("k").orderBy("t", "seq")
    opens = F.when(F.lag("t").over(w).isNull() | (F.col("t") - F.lag("t").over(w) > 3),
                   F.col("t"))
    plain = df.withColumn("_o", opens).withColumn(
        "start", F.max("_o").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(labelled.select("seq", "start").collect()) == \
        sorted(plain.select("seq", "start").collect())


@pytest.mark.parametrize("hot_rows", [1000, 2])
def test_sessions_of_odd_rows(spark, hot_rows):
    rows = [(1, None, 1), (2, None, 3), (3, None, 9), (4, None, 12), (5, None, 15), (6, None, None),
            (7, "a", 4), (7, "a", 4), (8, "a", 7), (9, "a", 10), (10, "a", 13), (11, "a", 17),
            (12, "b", None), (13, "", 5)]
    starts = [1, 1, 9, 9, 9, None, 4, 4, 4, 4, 4, 17, None, 5]

    def labelled(some):
        df = spark.createDataFrame(some, "seq BIGINT, k STRING, t BIGINT")
        return gap_sessions(df, ["k"], F.col("t"), [F.col("t"), F.col("seq")], 3, "start",
                            hot_rows=hot_rows).collect()

    assert Counter(map(tuple, labelled(rows))) == Counter(
        (*row, start) for row, start in zip(rows, starts))
    assert labelled([]) == []


def test_countdown_runs_deep_seeds(spark):
    seeds = spark.createDataFrame([(1, 0), (2, 1), (3, 100), (4, -3), (5, None), (6, 5000)],
                                  "seed_id BIGINT, v BIGINT")
    got = sorted(tuple(r) for r in iteration.countdown(seeds).collect())
    assert got == [(1, -1, 1), (2, 0, 1), (3, 0, 100), (4, -4, 1), (6, 0, 5000)]


def test_word_count_fixture(spark):
    lines = spark.createDataFrame(
        [(1, "Hello"), (2, "world"), (3, "1"), (4, "I think I hear them. Stand, ho! Who's there?"),
         (5, None), (6, ""), (7, "Größe a_b İstanbul")], "line_id BIGINT, line STRING")
    got = {r["word"]: r["n"] for r in text.word_count(lines).collect()}
    assert got["i"] == 3 and got["hello"] == 1 and got["s"] == 1 and got["a_b"] == 1
    assert got["gr"] == 1 and got["e"] == 1 and got["stanbul"] == 1
    tokens = text.tokenize_lines(lines).where("line_id = 4").orderBy("position").collect()
    assert [t["token"] for t in tokens][:3] == ["i", "think", "i"]


def test_local_time_parsing_and_formatting(spark):
    df = spark.createDataFrame(
        [("2020-07-13 14:16:17",), ("2020-7-13 14:16:17",), ("2021-02-30 00:00:00",),
         ("2021-01-01 24:00:00",), ("2024-06-03T10:00:00",), ("",), (None,)], "t STRING")
    got = [r[0] for r in df.select(parse_local_time_ms(F.col("t"))).collect()]
    assert got == [1594620977000, None, None, None, None, None, None]
    ts = spark.createDataFrame([(dt.datetime(2020, 7, 13, 6, 16, 17, 999999,
                                             tzinfo=dt.timezone.utc),)], "ts TIMESTAMP")
    assert ts.select(format_local_time(F.col("ts"))).first()[0] == "2020-07-13 14:16:17"


def test_sequence_includes_both_ends_and_feeds_the_loop(spark):
    from eventlens.sources.inline import sequence
    seeds = sequence(spark, 0, 100).withColumnRenamed("v", "seed_id").withColumn(
        "v", F.col("seed_id"))
    out = iteration.countdown(seeds)
    assert out.count() == 101
    assert sorted(r[0] for r in out.select("final_value").collect()) == [-1] + [0] * 100


def test_loop_of_twenty_million_steps(spark):
    rows = spark.createDataFrame([(20_000_000,), (3,), (-1,), (None,)], "v long")
    got = iterate_until(rows, "v", lambda v: v - 1, lambda v: v > 0).collect()
    assert sorted((r["final_value"], r["steps"]) for r in got) == [(-2, 1), (0, 3), (0, 20_000_000)]


TIME = '"createTime":"2024-06-01 08:00:00"'
DIGITS = "123456789012345678901234567890123456789012"
# Made-up messages, many deliberately broken, and the id of each valid one.
MESSAGES = [
    (f'{{"id":"a",{TIME}}}', "a"), (f' \n{{"id":7,{TIME}}} ', "7"), (f'{{"id":{DIGITS},{TIME}}}', DIGITS),
    (f'{{"id":1e3,{TIME}}}', "1000"), (f'{{"id":1.50,{TIME}}}', "1.50"), (f'{{"id":-2.5e-1,{TIME}}}', "-0.25"),
    (f'{{"id":"1","id":"2",{TIME}}}', "2"), (f'{{"id":"1",{TIME},"x":1,"x":{{"y":1,"y":2}}}}', "1"),
    (f'{{"ID":"1","id":"3",{TIME}}}', "3"), (f'{{"id":"1",{TIME}}}garbage', None),
    (f'{{"id":"1",{TIME}}}] {{}}', None), (f'{{"id":"1",{TIME}}},{{}}', None), (f'{{"id":"1",{TIME}', None),
    (f'{{"id":"1",{TIME}}},{{"_end":1}}]', None), (f'[{{"id":"1",{TIME}}}]', None), (f'{{"id":true,{TIME}}}', None),
    (f'{{"id":null,{TIME}}}', None), (f"{{'id':'1',{TIME}}}", None), (f'{{"id":NaN,{TIME}}}', None), ("", None),
    ("7", None), ("null", None), (None, None), (b'{"id":"\xff",' + TIME.encode() + b"}", None),
]


def test_valid_messages_and_their_ids(spark):
    rows = [(k, m.encode() if isinstance(m, str) else m) for k, (m, _) in enumerate(MESSAGES)]
    got = decode_messages(spark.createDataFrame(rows, "k int, value binary"), ("id",)).collect()
    assert {r["k"]: None if r["reason"] else r["id"] for r in got} == {
        k: want for k, (_, want) in enumerate(MESSAGES)}


def test_a_hot_key_within_one_hour_is_cut_into_even_parts(spark):
    rows = spark.range(9000).selectExpr(
        "if(id % 3 = 0, null, if(id % 3 = 1, 'hot', string(id))) as k", "id * 300 as t")
    parts, split = with_parts(rows, ["k"], F.col("t"), hot_rows=500)
    sizes = parts.groupBy("k", "_part").count().where("k is null or k = 'hot'").collect()
    assert split and parts.count() == 9000
    assert len(sizes) >= 12 and max(r["count"] for r in sizes) <= 500
    assert parts.where("k != 'hot'").select("_part").distinct().collect() == [(-1,)]

"""Reference SQL (DuckDB) for the transaction jobs, over a view named transactions.

The fraud statements use the rule's plain form: a row alerts when it is large and its
direct predecessor (per account, in the job's order) is small and less than 60 s
earlier on the job's clock.
"""

FRAUD_ALERTS = r"""
WITH o AS (
  SELECT *, lag(amount) OVER w AS prev_amount, lag(txn_id) OVER w AS prev_id,
            lag(received_at) OVER w AS prev_at
  FROM transactions WINDOW w AS (PARTITION BY account_id ORDER BY received_at, txn_id)
)
SELECT account_id, txn_id, received_at, prev_id AS flag_txn_id, amount FROM o
WHERE amount > 500.0 AND prev_amount < 1.0
  AND epoch_us(received_at) - epoch_us(prev_at) < 60000000
"""

FRAUD_ALERTS_EVENT_TIME = r"""
WITH o AS (
  SELECT *, lag(amount) OVER w AS prev_amount, lag(txn_id) OVER w AS prev_id,
            lag(ts) OVER w AS prev_ts
  FROM transactions WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id, received_at)
)
SELECT account_id, txn_id, received_at, prev_id AS flag_txn_id, amount FROM o
WHERE amount > 500.0 AND prev_amount < 1.0 AND epoch_us(ts) - epoch_us(prev_ts) < 60000000
"""

FRAUD_ALERT_COUNTS = "WITH alerts AS (" + FRAUD_ALERTS + r""")
SELECT account_id, count(*)::BIGINT AS alerts, sum(amount) AS alert_amount,
       min(received_at) AS first_alert_at, max(received_at) AS last_alert_at
FROM alerts GROUP BY account_id
"""

ACCOUNT_AMOUNT_SUMS = r"""
SELECT account_id, sum(amount) AS total_amount, count(*)::BIGINT AS n_rows,
       first(txn_id ORDER BY received_at, txn_id) AS first_txn_id,
       first(ts ORDER BY received_at, txn_id) AS first_ts
FROM transactions GROUP BY account_id
"""

ACCOUNT_SESSION_TOTALS = r"""
WITH o AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                   OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END
            AS opens
  FROM transactions WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id)
),
s AS (
  SELECT *, sum(opens) OVER (PARTITION BY account_id ORDER BY ts, txn_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT account_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
       sum(amount) AS total_amount, count(*)::BIGINT AS n_rows
FROM s GROUP BY account_id, sid
"""

ACCOUNT_WINDOW_TOTALS = r"""
SELECT account_id, make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS window_start,
       make_timestamp((epoch_us(ts) // 3600000000) * 3600000000 + 3600000000) AS window_end,
       sum(amount) AS total_amount, count(*)::BIGINT AS n_rows
FROM transactions GROUP BY 1, 2, 3
"""

RANK_TRANSACTIONS_BY_AMOUNT = r"""
SELECT txn_id, account_id, amount, ts, received_at,
       rank() OVER (ORDER BY amount DESC NULLS LAST)::BIGINT AS rank
FROM transactions
"""

SMALLEST_TWO_PER_ACCOUNT = r"""
SELECT account_id, pos::INT AS pos, txn_id, amount, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY amount, txn_id, received_at)
            AS pos
  FROM transactions WHERE amount IS NOT NULL
) WHERE pos <= 2
"""

SPLIT_AMOUNTS = r"""
SELECT txn_id, account_id, amount, ts, received_at,
       CASE WHEN amount > 0 THEN 'positive' ELSE 'rest' END AS side
FROM transactions
"""

FORMAT_EVENT_TIME = r"""
SELECT txn_id, received_at,
       strftime(make_timestamp(epoch_us(ts) + 28800000000), '%Y-%m-%d %H:%M:%S') AS ts_text
FROM transactions
"""

CALENDAR_COLUMNS = r"""
SELECT txn_id, (epoch_us(ts) // 1000000)::BIGINT AS epoch_s,
       CAST(make_timestamp(epoch_us(ts) + 28800000000) AS DATE) AS local_date,
       CAST(CAST(make_timestamp(epoch_us(ts) + 28800000000) AS DATE) - INTERVAL 1 MONTH AS DATE)
         AS month_before
FROM transactions
"""

SQL_TABLE_VIEW = r"""
SELECT account_id, count(*)::BIGINT AS n_rows, sum(amount) AS total_amount
FROM transactions GROUP BY account_id
"""

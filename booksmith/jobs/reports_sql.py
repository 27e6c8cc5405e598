"""Reference SQL (DuckDB dialect) for the review jobs, used to test them."""

from booksmith.jobs.ledger_sql import CLEAN_FEED_CTE, CLEAN_LEDGER_CTE, _DATE

QUARANTINE_FEED_ROWS = f"""
SELECT f.export_file, f.txn_date, f.account, f.description, f.signed_amount,
  CASE WHEN ({_DATE.format(c='f.txn_date')}) IS NULL THEN 'bad_date'
       WHEN f.signed_amount IS NULL THEN 'no_amount'
       WHEN a.account IS NULL THEN 'unknown_account' END AS reason
FROM feed f LEFT JOIN accounts a ON f.account = a.account
WHERE ({_DATE.format(c='f.txn_date')}) IS NULL OR f.signed_amount IS NULL OR a.account IS NULL"""

QUARANTINE_LEDGER_ROWS = f"""
SELECT id, txn_date, account, item, signed_amount,
  CASE WHEN id IS NULL THEN 'no_id'
       WHEN ({_DATE.format(c='txn_date')}) IS NULL THEN 'bad_date'
       WHEN signed_amount IS NULL THEN 'no_amount' END AS reason
FROM ledger
WHERE id IS NULL OR ({_DATE.format(c='txn_date')}) IS NULL OR signed_amount IS NULL"""

UNKNOWN_ACCOUNT_ROWS = f"""
WITH {CLEAN_LEDGER_CTE}, {CLEAN_FEED_CTE.strip()},
u AS (
  SELECT 'ledger' AS source, account, txn_date, signed_amount FROM l
  UNION ALL SELECT 'feed', account, txn_date, signed_amount FROM f
)
SELECT source, account, count(*) AS n_rows, CAST(sum(signed_amount) AS DECIMAL(18,2)) AS total,
       min(txn_date) AS first_date, max(txn_date) AS last_date
FROM u WHERE account NOT IN (SELECT account FROM accounts)
GROUP BY source, account"""

UNBOOKED_BALANCES = f"""
WITH {CLEAN_LEDGER_CTE},
r AS (
  SELECT b.account, CAST(b.balance AS DECIMAL(18,2)) AS balance, b.as_of,
    CASE WHEN a.account IS NULL THEN 'unknown_account'
         WHEN a.account_type IS NULL OR a.account_type NOT IN ('Investment', 'Loan') THEN 'not_reconcilable'
         WHEN NOT EXISTS (SELECT 1 FROM l WHERE l.account = b.account) THEN 'no_history'
         WHEN b.balance IS NULL THEN 'no_balance' END AS reason
  FROM balances b LEFT JOIN accounts a ON b.account = a.account
)
SELECT * FROM r WHERE reason IS NOT NULL"""

LAGGING_ACCOUNTS = f"""
WITH {CLEAN_LEDGER_CTE},
m AS (SELECT max(txn_date) AS latest FROM l),
last AS (SELECT account, max(txn_date) AS last_date FROM l GROUP BY account)
SELECT a.account, a.account_type, last.last_date,
       CAST(CASE WHEN last.last_date IS NOT NULL THEN m.latest - last.last_date END AS INTEGER) AS days_behind
FROM accounts a LEFT JOIN last ON a.account = last.account, m
WHERE a.account_type <> 'Investment'
  AND (last.last_date IS NULL OR m.latest - last.last_date >= 5)"""

ATTRIBUTE_DRIFT = f"""
WITH {CLEAN_LEDGER_CTE},
j AS (
  SELECT l.account,
    (l.account_type <> coalesce(a.account_type, '')) AS d_type,
    (l.owner <> coalesce(a.owner, '')) AS d_owner,
    (l.statement_day IS DISTINCT FROM a.statement_day) AS d_day,
    (l.pay_in_full IS DISTINCT FROM a.pay_in_full) AS d_pay
  FROM l JOIN accounts a ON l.account = a.account
),
s AS (
  SELECT account, 'account_type' AS attribute, count(*) FILTER (WHERE d_type) AS n_rows FROM j GROUP BY account
  UNION ALL SELECT account, 'owner', count(*) FILTER (WHERE d_owner) FROM j GROUP BY account
  UNION ALL SELECT account, 'statement_day', count(*) FILTER (WHERE d_day) FROM j GROUP BY account
  UNION ALL SELECT account, 'pay_in_full', count(*) FILTER (WHERE d_pay) FROM j GROUP BY account
)
SELECT * FROM s WHERE n_rows > 0"""

MISSED_LATE_ROWS = f"""
WITH {CLEAN_LEDGER_CTE}, {CLEAN_FEED_CTE.strip()},
cut AS (SELECT CAST(max(txn_date) - INTERVAL 5 DAY AS DATE) AS cutoff FROM l),
c AS (
  SELECT f.txn_date, f.account, f.description, f.signed_amount, count(*) AS n_feed_rows
  FROM f JOIN accounts a ON f.account = a.account, cut
  WHERE a.account_type <> 'Investment' AND f.txn_date IS NOT NULL AND f.txn_date <= cut.cutoff
    AND f.signed_amount IS NOT NULL
  GROUP BY ALL
)
SELECT * FROM c WHERE NOT EXISTS (
  SELECT 1 FROM l WHERE l.txn_date = c.txn_date AND l.account = c.account AND l.item = c.description
    AND l.signed_amount = c.signed_amount)"""

EXPORT_OVERLAP = f"""
WITH {CLEAN_FEED_CTE},
files AS (SELECT DISTINCT export_file, exported_at FROM f),
ranked AS (SELECT *, row_number() OVER (ORDER BY exported_at, export_file) AS rk FROM files),
lines AS (SELECT f.*, r.rk FROM f JOIN ranked r USING (export_file)),
firsts AS (
  SELECT txn_date, account, description, signed_amount, min(rk) AS first_rk
  FROM lines GROUP BY txn_date, account, description, signed_amount
)
SELECT l.export_file, l.exported_at, count(*) AS n_rows,
  count(*) FILTER (WHERE l.rk = x.first_rk) AS n_new,
  count(*) - count(*) FILTER (WHERE l.rk = x.first_rk) AS n_repeat
FROM lines l JOIN firsts x
  ON l.txn_date IS NOT DISTINCT FROM x.txn_date AND l.account = x.account
 AND l.description = x.description AND l.signed_amount IS NOT DISTINCT FROM x.signed_amount
GROUP BY l.export_file, l.exported_at"""

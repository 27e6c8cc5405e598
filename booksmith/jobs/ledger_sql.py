"""Reference SQL (DuckDB dialect) for the ledger jobs, used to test them.

Each constant states in plain SQL what the job of the same name returns,
over views named after the tables.  Where a job leaves a choice open (tied
rules, which duplicate survives) the SQL makes the same documented choice as
the job: most votes, then a non-blank pair, then category and subcategory
ascending; among unnoted duplicates the lowest old id.
"""

# A date text is valid as M/d/yyyy or yyyy-MM-dd when it names a real day.
_DATE = """CASE
    WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE)
    WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE)
  END"""


def _blank(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ('NaN', 'nan') THEN '' ELSE {c} END AS {c}"


CLEAN_LEDGER_CTE = f"""
l AS (
  SELECT id,
    {_DATE.format(c='txn_date')} AS txn_date,
    {_blank('account')}, {_blank('item')},
    CAST(amount AS DECIMAL(18,2)) AS amount,
    CAST(signed_amount AS DECIMAL(18,2)) AS signed_amount,
    {_blank('txn_type')}, {_blank('category')}, {_blank('subcategory')}, {_blank('note')},
    coalesce(is_subscription, false) AS is_subscription,
    coalesce(is_return, false) AS is_return,
    {_blank('account_type')}, {_blank('owner')},
    statement_day, pay_in_full
  FROM ledger WHERE id IS NOT NULL
)"""

CLEAN_FEED_CTE = f"""
f AS (
  SELECT export_file, CAST(exported_at AS TIMESTAMP) AS exported_at,
    {_DATE.format(c='txn_date')} AS txn_date,
    account, description, source_category, tags,
    CAST(signed_amount AS DECIMAL(18,2)) AS signed_amount
  FROM feed
)"""

LOAD_LEDGER = f"WITH {CLEAN_LEDGER_CTE} SELECT * FROM l"

LOAD_ACCOUNTS = """
SELECT account, account_type, owner, statement_day, pay_in_full,
       CAST(credit_limit AS DECIMAL(18,2)) AS credit_limit
FROM accounts"""

LOAD_BALANCES = "SELECT account, CAST(balance AS DECIMAL(18,2)) AS balance, as_of FROM balances"

LOAD_FEED = f"WITH {CLEAN_FEED_CTE} SELECT * FROM f"

CATEGORY_VOTES = f"""
WITH {CLEAN_LEDGER_CTE}
SELECT account, item, txn_type, category, subcategory, count(*) AS votes
FROM l GROUP BY ALL"""

_VOTES_CTE = f"""{CLEAN_LEDGER_CTE},
v AS (SELECT account, item, txn_type, category, subcategory, count(*) AS votes FROM l GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account, item, txn_type
                               ORDER BY votes DESC, (category = '') ASC, category ASC, subcategory ASC) AS rk,
         max(votes) OVER (PARTITION BY account, item, txn_type) AS top_votes
  FROM v
),
rules AS (
  SELECT account, item, txn_type, category, subcategory, votes
  FROM ranked WHERE rk = 1 AND subcategory IS DISTINCT FROM 'Event'
)"""

LEARN_CATEGORY_RULES = f"WITH {_VOTES_CTE} SELECT * FROM rules"

TIED_RULE_KEYS = f"""
WITH {_VOTES_CTE},
top AS (SELECT *, count(*) OVER (PARTITION BY account, item, txn_type) AS n_tied
        FROM ranked WHERE votes = top_votes)
SELECT account, item, txn_type, category, subcategory, votes, n_tied FROM top WHERE n_tied >= 2"""

KEYS_WITHOUT_RULE = f"""
WITH {_VOTES_CTE}
SELECT account, item, txn_type, max(top_votes) AS top_votes,
       bool_and(subcategory = 'Event') AS certain
FROM ranked WHERE votes = top_votes
GROUP BY account, item, txn_type
HAVING bool_or(subcategory = 'Event')"""

AUTO_CATEGORISE = f"""
WITH {_VOTES_CTE}
SELECT l.id, l.txn_date, l.account, l.item, l.amount, l.signed_amount, l.txn_type,
  CASE WHEN l.category = '' THEN coalesce(r.category, '') ELSE l.category END AS category,
  CASE WHEN l.category = '' THEN coalesce(r.subcategory, '') ELSE l.subcategory END AS subcategory,
  l.note,
  CASE WHEN l.category = '' THEN coalesce(r.subcategory = 'Membership', false) ELSE l.is_subscription END
    AS is_subscription,
  l.is_return, l.account_type, l.owner, l.statement_day, l.pay_in_full
FROM l LEFT JOIN rules r
  ON l.category = '' AND l.account = r.account AND l.item = r.item AND l.txn_type = r.txn_type"""

HIGH_WATER_MARK = f"""
WITH {CLEAN_LEDGER_CTE}
SELECT max(txn_date) AS latest_date, CAST(max(txn_date) - INTERVAL 5 DAY AS DATE) AS cutoff FROM l"""

RECENT_FEED_ROWS = f"""
WITH {CLEAN_LEDGER_CTE}, {CLEAN_FEED_CTE.strip()},
cut AS (SELECT CAST(max(txn_date) - INTERVAL 5 DAY AS DATE) AS cutoff FROM l)
SELECT f.txn_date, f.account, f.description AS item, abs(f.signed_amount) AS amount, f.signed_amount,
  CASE WHEN f.signed_amount < 0 THEN 'Expense' ELSE 'Income' END AS txn_type,
  '' AS category, '' AS subcategory, '' AS note, false AS is_subscription, false AS is_return,
  a.account_type, a.owner, a.statement_day, a.pay_in_full, a.credit_limit
FROM f JOIN accounts a ON f.account = a.account, cut
WHERE a.account_type <> 'Investment' AND (cut.cutoff IS NULL OR f.txn_date > cut.cutoff)"""

DEDUP_KEEP_NOTES = f"""
WITH {CLEAN_LEDGER_CTE},
g AS (
  SELECT *, bool_or(note <> '') OVER w AS has_noted, row_number() OVER (w ORDER BY id) AS rk
  FROM l WINDOW w AS (PARTITION BY txn_date, account, item, signed_amount)
)
SELECT * EXCLUDE (has_noted, rk) FROM g WHERE note <> '' OR (NOT has_noted AND rk = 1)"""

DEDUP_REPORT = f"""
WITH {CLEAN_LEDGER_CTE}
SELECT txn_date, account, item, signed_amount, count(*) AS n_rows,
  count(*) FILTER (WHERE note <> '') AS n_noted,
  CASE WHEN count(*) FILTER (WHERE note <> '') > 0 THEN count(*) FILTER (WHERE note <> '') ELSE 1 END AS n_kept,
  count(*) - CASE WHEN count(*) FILTER (WHERE note <> '') > 0 THEN count(*) FILTER (WHERE note <> '') ELSE 1 END
    AS n_dropped
FROM l GROUP BY txn_date, account, item, signed_amount HAVING count(*) >= 2"""

_CURRENT_CTE = f"""{CLEAN_LEDGER_CTE},
cur AS (
  SELECT l.id, l.txn_date, l.account, l.item, l.amount, l.signed_amount, l.note,
         a.account_type, a.owner, a.statement_day, a.pay_in_full
  FROM l JOIN accounts a ON l.account = a.account
),
g AS (
  SELECT *, bool_or(note <> '') OVER w AS has_noted, row_number() OVER (w ORDER BY id) AS rk
  FROM cur WINDOW w AS (PARTITION BY txn_date, account, item, signed_amount)
),
d AS (SELECT * FROM g WHERE note <> '' OR (NOT has_noted AND rk = 1)),
totals AS (
  SELECT account, account_type, count(*) AS n_rows, CAST(sum(signed_amount) AS DECIMAL(18,2)) AS booked_total
  FROM d WHERE account_type IN ('Investment', 'Loan') GROUP BY account, account_type
)"""

ACCOUNT_TOTALS = f"WITH {_CURRENT_CTE} SELECT * FROM totals"

RECONCILE_BALANCES = f"""
WITH {_CURRENT_CTE},
gaps AS (
  SELECT t.account, t.account_type, b.as_of,
         CAST(CAST(b.balance AS DECIMAL(18,2)) - t.booked_total AS DECIMAL(18,2)) AS gap
  FROM totals t JOIN balances b ON t.account = b.account
)
SELECT g.as_of AS txn_date, g.account, 'Adjustment' AS item, abs(g.gap) AS amount, g.gap AS signed_amount,
  CASE WHEN g.gap > 0 THEN 'Income3' ELSE 'Expense3' END AS txn_type,
  CASE WHEN g.account_type = 'Investment' THEN 'Investment' ELSE 'Loan' END AS category,
  'Balance Change' AS subcategory, '' AS note, false AS is_subscription, false AS is_return,
  a.account_type, a.owner, a.statement_day, a.pay_in_full, a.credit_limit
FROM gaps g JOIN accounts a ON g.account = a.account
WHERE g.gap <> 0"""

# Every scored row meets the votes of all earlier months of its key.
BACKTEST_CATEGORY_RULES = f"""
WITH {CLEAN_LEDGER_CTE},
m AS (
  SELECT account, item, txn_type, category, subcategory, CAST(date_trunc('month', txn_date) AS DATE) AS month, count(*) AS n
  FROM l WHERE txn_date IS NOT NULL GROUP BY ALL),
s AS (SELECT * FROM m WHERE category <> '' AND subcategory <> ''),
k AS (SELECT DISTINCT account, item, txn_type, month FROM s),
v AS (
  SELECT k.account, k.item, k.txn_type, k.month, m.category, m.subcategory, sum(m.n) AS votes
  FROM k JOIN m ON k.account = m.account AND k.item = m.item AND k.txn_type = m.txn_type AND m.month < k.month GROUP BY ALL),
r AS (SELECT *, max(votes) OVER (PARTITION BY account, item, txn_type, month) AS most FROM v),
t AS (
  SELECT account, item, txn_type, month, count(*) AS n_top, min(category) AS top_category, min(subcategory) AS top_subcategory
  FROM r WHERE votes = most GROUP BY ALL),
o AS (
  SELECT s.month, s.n, CASE WHEN n_top > 1 THEN 'tied' WHEN n_top IS NULL OR top_category = '' OR top_subcategory = 'Event' THEN 'none'
    WHEN top_category = s.category AND top_subcategory = s.subcategory THEN 'right' ELSE 'wrong' END AS outcome
  FROM s LEFT JOIN t ON s.account = t.account AND s.item = t.item AND s.txn_type = t.txn_type AND s.month = t.month)
SELECT month, CAST(sum(n) AS BIGINT) AS n_scored,
  CAST(coalesce(sum(n) FILTER (WHERE outcome = 'right'), 0) AS BIGINT) AS n_correct, CAST(coalesce(sum(n) FILTER (WHERE outcome = 'wrong'), 0) AS BIGINT) AS n_wrong,
  CAST(coalesce(sum(n) FILTER (WHERE outcome = 'tied'), 0) AS BIGINT) AS n_tied, CAST(coalesce(sum(n) FILTER (WHERE outcome = 'none'), 0) AS BIGINT) AS n_no_rule
FROM o GROUP BY month"""

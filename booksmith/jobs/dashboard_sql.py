"""Reference SQL (DuckDB dialect) for the dashboard jobs, used to test them."""

from booksmith.jobs.ledger_sql import CLEAN_LEDGER_CTE

_DEDUP_CTE = f"""{CLEAN_LEDGER_CTE},
g AS (
  SELECT *, bool_or(note <> '') OVER w AS has_noted, row_number() OVER (w ORDER BY id) AS rk
  FROM l WINDOW w AS (PARTITION BY txn_date, account, item, signed_amount)
),
d AS (SELECT * EXCLUDE (has_noted, rk) FROM g WHERE note <> '' OR (NOT has_noted AND rk = 1))"""

MONTHLY_CATEGORY_TOTALS = f"""
WITH {_DEDUP_CTE}
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, category, subcategory, count(*) AS n_rows,
  CAST(coalesce(sum(signed_amount) FILTER (WHERE signed_amount > 0), 0) AS DECIMAL(18,2)) AS money_in,
  CAST(coalesce(-sum(signed_amount) FILTER (WHERE signed_amount < 0), 0) AS DECIMAL(18,2)) AS money_out,
  CAST(coalesce(sum(signed_amount), 0) AS DECIMAL(18,2)) AS net
FROM d WHERE txn_date IS NOT NULL AND txn_type NOT IN ('Income3', 'Expense3')
GROUP BY ALL"""

SUBSCRIPTION_SUMMARY = f"""
WITH {_DEDUP_CTE},
s AS (SELECT *, row_number() OVER (PARTITION BY account, item ORDER BY txn_date DESC, id DESC) AS rk
      FROM d WHERE is_subscription AND txn_date IS NOT NULL)
SELECT account, item, count(*) AS n_charges, min(txn_date) AS first_date,
  max(txn_date) AS last_date, max(signed_amount) FILTER (WHERE rk = 1) AS last_amount,
  CAST(sum(signed_amount) AS DECIMAL(18,2)) AS total
FROM s GROUP BY account, item"""

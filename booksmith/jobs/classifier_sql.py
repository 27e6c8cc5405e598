"""Reference SQL (DuckDB dialect) for the deterministic classifier jobs, used to test them."""

from booksmith.jobs.ledger_sql import CLEAN_LEDGER_CTE

_EXAMPLES_CTE = f"""{CLEAN_LEDGER_CTE},
ex AS (
  SELECT id, account, item, txn_type, account_type, signed_amount,
    CAST(year(txn_date) AS INTEGER) AS year, CAST(month(txn_date) AS INTEGER) AS month,
    CAST(day(txn_date) AS INTEGER) AS day, CAST(isodow(txn_date) - 1 AS INTEGER) AS weekday,
    category || ':' || subcategory AS label
  FROM l
  WHERE txn_date IS NOT NULL AND year(txn_date) IN (2022, 2023) AND category <> '' AND subcategory <> ''
)"""

TRAINING_EXAMPLES = f"WITH {_EXAMPLES_CTE} SELECT * FROM ex"

ONE_HOT_FEATURES = f"""
WITH {_EXAMPLES_CTE},
long AS (
  SELECT id, 'account' AS feature, account AS level FROM ex
  UNION ALL SELECT id, 'item', item FROM ex
  UNION ALL SELECT id, 'txn_type', txn_type FROM ex
  UNION ALL SELECT id, 'account_type', account_type FROM ex
),
levels AS (
  SELECT feature, level, row_number() OVER (PARTITION BY feature ORDER BY level COLLATE "binary") - 1 AS pos
  FROM (SELECT DISTINCT feature, level FROM long WHERE level IS NOT NULL)
)
SELECT long.id, long.feature, long.level, CAST(levels.pos - 1 AS INTEGER) AS idx
FROM long JOIN levels ON long.feature = levels.feature AND long.level = levels.level
WHERE levels.pos > 0"""

STANDARDISE_FEATURES = f"""
WITH {_EXAMPLES_CTE},
long AS (
  SELECT id, 'signed_amount' AS feature, CAST(signed_amount AS DOUBLE) AS value FROM ex
  UNION ALL SELECT id, 'year', year FROM ex
  UNION ALL SELECT id, 'month', month FROM ex
  UNION ALL SELECT id, 'day', day FROM ex
  UNION ALL SELECT id, 'weekday', weekday FROM ex
),
stats AS (SELECT feature, avg(value) AS m, stddev_pop(value) AS sd FROM long GROUP BY feature)
SELECT long.id, long.feature,
  (long.value - stats.m) / CASE WHEN stats.sd = 0 THEN 1 ELSE stats.sd END AS z
FROM long JOIN stats USING (feature)"""

"""Reference SQL (DuckDB dialect) for the page jobs, used to test them.

DuckDB's regular expressions have no back-references, so this statement of
the extraction matches name and amount cells as ``td`` elements, the form
the stored pages use.
"""

_ROWS = r"""
WITH p AS (
  SELECT page_id, captured_at,
    regexp_replace(html, '(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>', '', 'g') AS h
  FROM net_worth_pages
),
g AS (
  SELECT page_id, captured_at,
    list_concat(
      list_transform(regexp_extract_all(h, '(?is)<tr\b[^>]*\sdata-group\s*=\s*["'']-1-investment["''][^>]*>(.*?)</tr\s*>', 1),
                     lambda x: {'g': '-1-investment', 'b': x}),
      list_transform(regexp_extract_all(h, '(?is)<tr\b[^>]*\sdata-group\s*=\s*["'']-3-loan["''][^>]*>(.*?)</tr\s*>', 1),
                     lambda x: {'g': '-3-loan', 'b': x})) AS rs
  FROM p
),
e AS (
  SELECT page_id, captured_at, CAST(i - 1 AS INTEGER) AS position, rs[i].g AS data_group, rs[i].b AS body
  FROM g, LATERAL (SELECT unnest(range(1, len(rs) + 1)) AS i)
),
t AS (
  SELECT page_id, captured_at, position, data_group,
    CASE WHEN regexp_matches(body, '(?is)<td\b[^>]*\sclass\s*=\s*"(?:[^"]*\s)?pc-datagrid__row-description(?:\s[^"]*)?"[^>]*>(.*?)</td\s*>')
      THEN regexp_extract(body, '(?is)<td\b[^>]*\sclass\s*=\s*"(?:[^"]*\s)?pc-datagrid__row-description(?:\s[^"]*)?"[^>]*>(.*?)</td\s*>', 1) END AS name_html,
    CASE WHEN regexp_matches(body, '(?is)<td\b[^>]*\sclass\s*=\s*"(?:[^"]*\s)?tabular-numbers(?:\s[^"]*)?"[^>]*>(.*?)</td\s*>')
      THEN regexp_extract(body, '(?is)<td\b[^>]*\sclass\s*=\s*"(?:[^"]*\s)?tabular-numbers(?:\s[^"]*)?"[^>]*>(.*?)</td\s*>', 1) END AS amount_html
  FROM e
),
r AS (
  SELECT page_id, captured_at, position, data_group,
    coalesce(trim(regexp_replace(replace(replace(replace(replace(replace(regexp_replace(name_html, '<[^>]*>', '', 'g'),
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'), '\s+', ' ', 'g')), '') AS account,
    trim(regexp_replace(replace(replace(replace(replace(replace(regexp_replace(amount_html, '<[^>]*>', '', 'g'),
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'), '\s+', ' ', 'g')) AS balance_text
  FROM t
)"""

_SNAPSHOT = _ROWS + r""",
s AS (
  SELECT page_id, position, account,
    TRY_CAST(trim(replace(replace(balance_text, '$', ''), ',', '')) AS DECIMAL(18,2)) AS balance,
    CAST(timezone('UTC', captured_at) AS DATE) AS as_of, captured_at
  FROM r
)"""

EXTRACT_BALANCE_ROWS = _ROWS + " SELECT page_id, position, data_group, account, balance_text FROM r"

SNAPSHOT_BALANCES = _SNAPSHOT + " SELECT page_id, position, account, balance, as_of FROM s"

QUARANTINE_PAGE_ROWS = _ROWS + r"""
SELECT page_id, position, account, balance_text,
  CASE WHEN account = '' THEN 'no_name' WHEN balance_text IS NULL THEN 'no_amount' ELSE 'bad_amount' END AS reason
FROM r
WHERE account = '' OR balance_text IS NULL
   OR TRY_CAST(trim(replace(replace(balance_text, '$', ''), ',', '')) AS DECIMAL(18,2)) IS NULL"""

LATEST_BALANCE_PER_ACCOUNT = _SNAPSHOT + r""",
k AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY captured_at DESC, page_id DESC, position ASC) AS rk
      FROM s)
SELECT account, balance, as_of, page_id FROM k WHERE rk = 1"""

BALANCE_HISTORY = _SNAPSHOT + r""",
k AS (SELECT *, row_number() OVER (PARTITION BY account, as_of
                                   ORDER BY captured_at DESC, page_id DESC, position ASC) AS rk FROM s),
d AS (SELECT account, as_of, balance FROM k WHERE rk = 1)
SELECT account, as_of, balance,
  CAST(balance - lag(balance) OVER (PARTITION BY account ORDER BY as_of) AS DECIMAL(18,2)) AS change
FROM d"""

"""Reference SQL (DuckDB dialect) for the sync jobs, used to test them."""

_REMOTE = r"""CASE
    WHEN regexp_full_match(modified_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
      THEN timezone('UTC', TRY_CAST(modified_date AS TIMESTAMPTZ))
    WHEN regexp_full_match(modified_date, '\d+') THEN timezone('UTC', to_timestamp(CAST(modified_date AS BIGINT)))
  END"""

PARSE_DRIVE_TIMES = f"""
SELECT file_id, modified_date, {_REMOTE} AS remote_modified, ({_REMOTE}) IS NOT NULL AS readable
FROM drive_files"""

_PAIRS = f"""
pairs AS (
  SELECT d.file_id, d.folder_id, d.title AS name, {_REMOTE.replace('modified_date', 'd.modified_date')} AS remote_modified,
         timezone('UTC', l.modified) AS local_modified
  FROM drive_files d JOIN local_files l ON d.folder_id = l.folder_id AND d.title = l.name
  WHERE NOT d.trashed
)"""

MATCH_MANIFESTS = f"WITH {_PAIRS} SELECT * FROM pairs"

PLAN_SYNC = f"""
WITH {_PAIRS}
SELECT *, CASE WHEN name = 'Master Ledger.xlsx' THEN 'upload'
               WHEN local_modified > remote_modified THEN 'upload' ELSE 'download' END AS action
FROM pairs"""

_UNMATCHED = """
remote AS (SELECT folder_id, title AS name FROM drive_files WHERE NOT trashed),
unmatched AS (
  SELECT folder_id, name, 'cloud_only' AS side, count(*) AS n_files FROM remote r
  WHERE NOT EXISTS (SELECT 1 FROM local_files l WHERE l.folder_id = r.folder_id AND l.name = r.name)
  GROUP BY folder_id, name
  UNION ALL
  SELECT folder_id, name, 'local_only', count(*) FROM local_files l
  WHERE NOT EXISTS (SELECT 1 FROM remote r WHERE l.folder_id = r.folder_id AND l.name = r.name)
  GROUP BY folder_id, name
)"""

UNMATCHED_FILES = f"WITH {_UNMATCHED} SELECT folder_id, name, side, n_files FROM unmatched"

SYNC_SUMMARY = f"""
WITH {_PAIRS}, {_UNMATCHED.strip()},
plan AS (SELECT folder_id, CASE WHEN name = 'Master Ledger.xlsx' THEN 'upload'
                                WHEN local_modified > remote_modified THEN 'upload' ELSE 'download' END AS action
         FROM pairs),
folders AS (SELECT folder_id FROM plan UNION SELECT folder_id FROM unmatched)
SELECT f.folder_id,
  (SELECT count(*) FROM plan p WHERE p.folder_id = f.folder_id AND action = 'upload') AS n_upload,
  (SELECT count(*) FROM plan p WHERE p.folder_id = f.folder_id AND action = 'download') AS n_download,
  (SELECT count(*) FROM unmatched u WHERE u.folder_id = f.folder_id) AS n_skipped,
  (SELECT count(*) FROM drive_files d WHERE d.folder_id = f.folder_id AND d.trashed) AS n_trashed
FROM folders f"""

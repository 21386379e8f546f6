"""Reference SQL for the pipeline's queries, for checking them on DuckDB.

Each constant computes what the job of the same name in ``jobs`` returns,
over the input tables registered as views under their own names
(``raw_trades``, ``staged_trades``, ``valid_trades``, ``rejected_trades``,
``landed_files``, ``file_lines``, ``run_schedule``).  Run parameters are
those of the first scheduled run, as in the jobs.  DuckDB's date parsing is
lenient, so dates are guarded by a pattern; sums of integers are cast back
to BIGINT.
"""

# Parameters of the first scheduled run: batch date, business date, audit time.
PARAMS_CTE = """p AS (
  SELECT etl_date AS e, as_of AS a, CAST(timezone('UTC', started_at) AS TIMESTAMP) AS n
  FROM run_schedule ORDER BY run_id LIMIT 1
)"""

# A decimal number and an exact yyyy-MM-dd date, as the cleaning rules read them.
DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
DATE_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _text(c: str, default: str) -> str:
    return f"coalesce(nullif(trim({c}, ' '), ''), '{default}')"


def _dec(c: str, p: int, s: int) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}, ' '), '{DECIMAL_RE}') "
        f"THEN try_cast(trim({c}, ' ') AS DECIMAL({p},{s})) END"
    )


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}, ' '), '{DATE_RE}') "
        f"THEN CAST(try_strptime(trim({c}, ' '), '%Y-%m-%d') AS DATE) END"
    )


# Every raw row cleaned with the first run's business date and audit time.
CLEANED_CTE = f"""cleaned AS (
  SELECT
    {_text('r.trade_id', 'UNKNOWN')} AS trade_id,
    CAST(coalesce({_dec('r.version', 10, 0)}, 0) AS BIGINT) AS version,
    {_text('r.counterparty', 'UNKNOWN')} AS counterparty,
    coalesce({_dec('r.notional', 18, 2)}, CAST(0 AS DECIMAL(18,2))) AS notional,
    {_text('r.currency', 'USD')} AS currency,
    {_date('r.maturity_date')} AS maturity_date,
    coalesce({_date('r.execution_date')}, p.a) AS execution_date,
    r.etl_date,
    p.n AS last_updated_date
  FROM raw_trades r, p
)"""

STAGED_COLS = "trade_id, version, counterparty, notional, currency, maturity_date, execution_date, etl_date, last_updated_date"
VALID_COLS = "trade_id, version, counterparty, notional, currency, maturity_date, execution_date, trade_status, etl_date, last_updated_date"
REJECTED_COLS = "trade_id, version, counterparty, notional, currency, maturity_date, execution_date, etl_date, rejection_reason, last_updated_date"

DELIVERY_ORDER = (
    "etl_date DESC NULLS LAST, counterparty DESC NULLS LAST, notional DESC NULLS LAST, "
    "currency DESC NULLS LAST, maturity_date DESC NULLS LAST, execution_date DESC NULLS LAST"
)

# The run's batch: the window's cleaned rows, latest delivery per trade version.
BATCH_CTE = f"""batch AS (
  SELECT {STAGED_COLS} FROM (
    SELECT c.*, row_number() OVER (PARTITION BY trade_id, version ORDER BY {DELIVERY_ORDER}) AS rn
    FROM cleaned c, p
    WHERE c.etl_date BETWEEN CAST(p.e - INTERVAL 1 DAY AS DATE) AND p.e
  ) WHERE rn = 1
)"""

# Batch rows with the stored version, candidacy, and the version after the upsert.
ANNOTATED_CTE = f"""stored AS (
  SELECT trade_id, max(version) AS stored_version FROM valid_trades GROUP BY trade_id
), ann0 AS (
  SELECT b.*, s.stored_version,
    (b.maturity_date IS NOT NULL AND b.maturity_date >= b.execution_date
     AND (s.stored_version IS NULL OR b.version >= s.stored_version)) AS is_candidate
  FROM batch b LEFT JOIN stored s USING (trade_id)
), ann AS (
  SELECT *, coalesce(accepted_version, stored_version) AS existing_version FROM (
    SELECT *, max(CASE WHEN is_candidate THEN version END) OVER (PARTITION BY trade_id) AS accepted_version
    FROM ann0
  )
)"""

KEPT_CTE = f"""kept AS (
  SELECT trade_id, version, counterparty, notional, currency, maturity_date, execution_date,
    CASE WHEN maturity_date < p.a THEN 'EXPIRED' ELSE 'ACTIVE' END AS trade_status,
    etl_date, p.n AS last_updated_date
  FROM ann, p WHERE is_candidate AND version = accepted_version
)"""

NEW_REJECTIONS_CTE = f"""new_rejections AS (
  SELECT trade_id, version, counterparty, notional, currency, maturity_date, execution_date, etl_date,
    CASE
      WHEN maturity_date IS NULL THEN 'INVALID_MATURITY_DATE: NULL or unparseable date'
      WHEN maturity_date < execution_date THEN 'MATURITY_BEFORE_EXECUTION: maturity_date ('
        || strftime(maturity_date, '%Y-%m-%d') || ') < execution_date (' || strftime(execution_date, '%Y-%m-%d') || ')'
      WHEN existing_version IS NOT NULL AND version < existing_version THEN 'STALE_VERSION: incoming version ('
        || CAST(version AS VARCHAR) || ') < existing version (' || CAST(existing_version AS VARCHAR) || ')'
      ELSE 'UNKNOWN_REJECTION'
    END AS rejection_reason,
    p.n AS last_updated_date
  FROM ann, p
  WHERE maturity_date IS NULL OR maturity_date < execution_date
     OR (existing_version IS NOT NULL AND version < existing_version)
)"""

_RUN = f"WITH {PARAMS_CTE}, {CLEANED_CTE}, {BATCH_CTE}"

CLEAN_TRADES_SQL = f"WITH {PARAMS_CTE}, {CLEANED_CTE} SELECT {STAGED_COLS} FROM cleaned"

BATCH_WINDOW_SQL = f"""WITH {PARAMS_CTE}
SELECT r.* FROM raw_trades r, p WHERE r.etl_date BETWEEN CAST(p.e - INTERVAL 1 DAY AS DATE) AND p.e"""

DEDUP_LATEST_DELIVERY_SQL = f"""WITH {PARAMS_CTE}, {CLEANED_CTE}
SELECT {STAGED_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_id, version ORDER BY {DELIVERY_ORDER}) AS rn FROM cleaned
) WHERE rn = 1"""

MATURITY_FILTER_SQL = f"""WITH {PARAMS_CTE}, {CLEANED_CTE}
SELECT {STAGED_COLS} FROM cleaned WHERE maturity_date IS NOT NULL AND maturity_date >= execution_date"""

STAGE_WINDOW_SQL = f"""{_RUN}
SELECT {STAGED_COLS} FROM staged_trades s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.trade_id = s.trade_id AND b.version = s.version)
UNION ALL SELECT {STAGED_COLS} FROM batch"""

VERSION_GUARD_SQL = f"""{_RUN}, {ANNOTATED_CTE}
SELECT {STAGED_COLS} FROM ann WHERE is_candidate"""

LATEST_VERSION_SQL = f"""{_RUN}, {ANNOTATED_CTE}, {KEPT_CTE}
SELECT {VALID_COLS} FROM kept"""

ACCEPT_VALID_SQL = f"""{_RUN}, {ANNOTATED_CTE}, {KEPT_CTE}, merged AS (
  SELECT {VALID_COLS} FROM valid_trades v WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.trade_id = v.trade_id)
  UNION ALL SELECT {VALID_COLS} FROM kept
)
SELECT trade_id, version, counterparty, notional, currency, maturity_date, execution_date,
  CASE WHEN maturity_date < p.a THEN 'EXPIRED' ELSE trade_status END AS trade_status,
  etl_date, last_updated_date
FROM merged, p"""

STALE_LOOKUP_SQL = f"""{_RUN}, {ANNOTATED_CTE}
SELECT trade_id, version, existing_version,
  (existing_version IS NOT NULL AND version < existing_version) AS is_stale
FROM ann"""

REJECTION_REASON_SQL = f"""{_RUN}, {ANNOTATED_CTE}, {NEW_REJECTIONS_CTE}
SELECT {REJECTED_COLS} FROM new_rejections"""

LOG_REJECTIONS_SQL = f"""{_RUN}, {ANNOTATED_CTE}, {NEW_REJECTIONS_CTE}
SELECT {REJECTED_COLS} FROM rejected_trades r
WHERE NOT EXISTS (SELECT 1 FROM new_rejections n WHERE n.trade_id = r.trade_id AND n.version = r.version)
UNION ALL SELECT {REJECTED_COLS} FROM new_rejections"""

TRADE_STATUS_SQL = f"""WITH {PARAMS_CTE}
SELECT trade_id, CASE WHEN maturity_date < p.a THEN 'EXPIRED' ELSE 'ACTIVE' END AS trade_status
FROM valid_trades, p"""

EXPIRE_SWEEP_SQL = f"""WITH {PARAMS_CTE}
SELECT trade_id, version, counterparty, notional, currency, maturity_date, execution_date,
  CASE WHEN maturity_date < p.a THEN 'EXPIRED' ELSE trade_status END AS trade_status,
  etl_date, last_updated_date
FROM valid_trades, p"""

MAX_VERSION_SQL = "SELECT trade_id, max(version) AS max_version FROM valid_trades GROUP BY trade_id"

KEYED_UPSERT_SQL = f"""WITH src AS (
  SELECT trade_id, version, counterparty, notional, currency, maturity_date, execution_date,
    'ACTIVE' AS trade_status, etl_date, last_updated_date
  FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY version DESC) AS rn FROM staged_trades)
  WHERE rn = 1
)
SELECT {VALID_COLS} FROM valid_trades v WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.trade_id = v.trade_id)
UNION ALL SELECT {VALID_COLS} FROM src"""

CHECK_SUITE_SQL = """
SELECT 'staged_trades' AS table_name, 'trade_id' AS column_name, 'not_null' AS check_name,
  (SELECT count(*) FROM staged_trades WHERE trade_id IS NULL) AS failures
UNION ALL SELECT 'staged_trades', 'version', 'not_null', (SELECT count(*) FROM staged_trades WHERE version IS NULL)
UNION ALL SELECT 'valid_trades', 'trade_id', 'not_null', (SELECT count(*) FROM valid_trades WHERE trade_id IS NULL)
UNION ALL SELECT 'valid_trades', 'trade_id', 'unique', (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM valid_trades WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1))
UNION ALL SELECT 'valid_trades', 'maturity_date', 'not_null', (SELECT count(*) FROM valid_trades WHERE maturity_date IS NULL)
UNION ALL SELECT 'valid_trades', 'currency', 'accepted_values', (SELECT count(*) FROM valid_trades
  WHERE currency NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'AUD', 'CAD', 'CHF'))
UNION ALL SELECT 'valid_trades', 'trade_status', 'accepted_values', (SELECT count(*) FROM valid_trades
  WHERE trade_status NOT IN ('ACTIVE', 'EXPIRED'))
UNION ALL SELECT 'rejected_trades', 'trade_id', 'not_null', (SELECT count(*) FROM rejected_trades WHERE trade_id IS NULL)
UNION ALL SELECT 'rejected_trades', 'rejection_reason', 'not_null', (SELECT count(*) FROM rejected_trades WHERE rejection_reason IS NULL)
"""

CHECK_NOT_NULL_SQL = """
SELECT 'staged_trades' AS table_name, 'trade_id' AS column_name, trade_id, version FROM staged_trades WHERE trade_id IS NULL
UNION ALL SELECT 'staged_trades', 'version', trade_id, version FROM staged_trades WHERE version IS NULL
UNION ALL SELECT 'valid_trades', 'trade_id', trade_id, version FROM valid_trades WHERE trade_id IS NULL
UNION ALL SELECT 'valid_trades', 'maturity_date', trade_id, version FROM valid_trades WHERE maturity_date IS NULL
UNION ALL SELECT 'rejected_trades', 'trade_id', trade_id, version FROM rejected_trades WHERE trade_id IS NULL
UNION ALL SELECT 'rejected_trades', 'rejection_reason', trade_id, version FROM rejected_trades WHERE rejection_reason IS NULL
"""

CHECK_UNIQUE_SQL = """SELECT trade_id, count(*) AS occurrences FROM valid_trades
WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'currency' AS column_name, currency AS value, count(*) AS rows FROM valid_trades
WHERE currency NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'AUD', 'CAD', 'CHF') GROUP BY currency
UNION ALL SELECT 'trade_status', trade_status, count(*) FROM valid_trades
WHERE trade_status NOT IN ('ACTIVE', 'EXPIRED') GROUP BY trade_status
"""

STATUS_COUNTS_SQL = """SELECT count(*) FILTER (WHERE trade_status = 'ACTIVE') AS active,
  count(*) FILTER (WHERE trade_status = 'EXPIRED') AS expired FROM valid_trades"""

REJECTED_COUNT_SQL = "SELECT count(*) AS rejected FROM rejected_trades"

TRADE_METRICS_SQL = f"""WITH s AS ({STATUS_COUNTS_SQL}), r AS ({REJECTED_COUNT_SQL})
SELECT CAST(active + expired + rejected AS BIGINT) AS total, active, expired, rejected FROM s, r"""

STATUS_BREAKDOWN_SQL = f"""WITH m AS ({TRADE_METRICS_SQL})
SELECT 'Active' AS status, active AS count FROM m
UNION ALL SELECT 'Expired', expired FROM m
UNION ALL SELECT 'Rejected', rejected FROM m"""

LAYER_STATS_SQL = """
SELECT 'raw_trades' AS table_name, (SELECT count(*) FROM raw_trades) AS row_count
UNION ALL SELECT 'staged_trades', (SELECT count(*) FROM staged_trades)
UNION ALL SELECT 'valid_trades', (SELECT count(*) FROM valid_trades)
UNION ALL SELECT 'rejected_trades', (SELECT count(*) FROM rejected_trades)
"""

_CLEAN_ID = _text("trade_id", "UNKNOWN")
_CLEAN_VERSION = f"CAST(coalesce({_dec('version', 10, 0)}, 0) AS BIGINT)"

CURRENCY_VIOLATIONS_SQL = f"""SELECT currency, count(*) AS rows, count(DISTINCT trade_id) AS trades,
  min(etl_date) AS first_etl_date, max(etl_date) AS last_etl_date
FROM (SELECT {_text('currency', 'USD')} AS currency, {_CLEAN_ID} AS trade_id, etl_date FROM raw_trades)
WHERE currency NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'AUD', 'CAD', 'CHF')
GROUP BY currency"""

VALID_REJECTED_OVERLAP_SQL = """SELECT v.trade_id, v.version AS valid_version, r.rejected_versions, r.max_rejected_version,
  r.max_rejected_version > v.version AS above_valid
FROM valid_trades v JOIN (
  SELECT trade_id, count(*) AS rejected_versions, max(version) AS max_rejected_version FROM rejected_trades GROUP BY trade_id
) r USING (trade_id)"""

TRADE_LINEAGE_SQL = f"""WITH r AS (
  SELECT {_CLEAN_ID} AS trade_id, {_CLEAN_VERSION} AS version, count(*) AS raw_rows FROM raw_trades GROUP BY ALL
), s AS (SELECT DISTINCT trade_id, version FROM staged_trades),
v AS (SELECT DISTINCT trade_id, version FROM valid_trades),
j AS (SELECT trade_id, version, max(rejection_reason) AS rejection_reason FROM rejected_trades GROUP BY ALL),
k AS (SELECT trade_id, version FROM r UNION SELECT trade_id, version FROM s
      UNION SELECT trade_id, version FROM v UNION SELECT trade_id, version FROM j)
SELECT k.trade_id, k.version, coalesce(r.raw_rows, 0) AS raw_rows,
  s.trade_id IS NOT NULL AS in_staged, v.trade_id IS NOT NULL AS is_valid, j.rejection_reason
FROM k
LEFT JOIN r ON r.trade_id IS NOT DISTINCT FROM k.trade_id AND r.version IS NOT DISTINCT FROM k.version
LEFT JOIN s ON s.trade_id IS NOT DISTINCT FROM k.trade_id AND s.version IS NOT DISTINCT FROM k.version
LEFT JOIN v ON v.trade_id IS NOT DISTINCT FROM k.trade_id AND v.version IS NOT DISTINCT FROM k.version
LEFT JOIN j ON j.trade_id IS NOT DISTINCT FROM k.trade_id AND j.version IS NOT DISTINCT FROM k.version"""

COUNTERPARTY_EXPOSURE_SQL = """SELECT counterparty, currency, count(*) AS trades, CAST(sum(notional) AS DECIMAL(28,2)) AS notional
FROM valid_trades WHERE trade_status = 'ACTIVE' GROUP BY counterparty, currency"""

EXECUTION_LAG_SQL = f"""SELECT etl_date, CAST(etl_date - e AS INTEGER) AS lag_days, count(*) AS rows
FROM (SELECT etl_date, {_date('execution_date')} AS e FROM raw_trades) WHERE e IS NOT NULL GROUP BY ALL"""

VERSION_GAPS_SQL = """SELECT trade_id, max_version, present, max_version - present AS missing FROM (
  SELECT trade_id, max(version) AS max_version, count(DISTINCT CASE WHEN version >= 1 THEN version END) AS present
  FROM staged_trades GROUP BY trade_id
) WHERE max_version >= 1 AND max_version - present > 0"""

EXPIRING_SOON_SQL = f"""WITH {PARAMS_CTE}
SELECT trade_id, counterparty, currency, notional, maturity_date, CAST(maturity_date - p.a AS INTEGER) AS days_to_maturity
FROM valid_trades, p
WHERE trade_status = 'ACTIVE' AND maturity_date BETWEEN p.a AND CAST(p.a + INTERVAL 30 DAY AS DATE)"""

REJECTION_SUMMARY_SQL = """SELECT etl_date, split_part(rejection_reason, ':', 1) AS reason_kind,
  count(*) AS rows, count(DISTINCT trade_id) AS trades
FROM rejected_trades GROUP BY ALL"""

DAILY_FEED_VOLUME_SQL = f"""SELECT etl_date, count(DISTINCT source_file) AS files, count(*) AS rows,
  count(DISTINCT trade_id) AS trades, count(DISTINCT (trade_id, version)) AS versions
FROM (SELECT etl_date, source_file, {_CLEAN_ID} AS trade_id, {_CLEAN_VERSION} AS version FROM raw_trades)
GROUP BY etl_date"""

_PAYLOAD = "(counterparty, notional, currency, maturity_date, execution_date)"

DUPLICATE_DELIVERIES_SQL = f"""WITH {PARAMS_CTE}, {CLEANED_CTE}
SELECT trade_id, version, count(*) AS deliveries, count(DISTINCT etl_date) AS days,
  min(etl_date) AS first_etl_date, max(etl_date) AS last_etl_date, count(DISTINCT {_PAYLOAD}) AS payloads
FROM cleaned GROUP BY trade_id, version HAVING count(*) > 1"""

CONFLICTING_RESENDS_SQL = f"""WITH {PARAMS_CTE}, {CLEANED_CTE}
SELECT trade_id, version, etl_date, count(*) AS rows, count(DISTINCT {_PAYLOAD}) AS payloads
FROM cleaned GROUP BY trade_id, version, etl_date HAVING count(DISTINCT {_PAYLOAD}) > 1"""

OUT_OF_ORDER_VERSIONS_SQL = f"""WITH k AS (
  SELECT DISTINCT {_CLEAN_ID} AS trade_id, {_CLEAN_VERSION} AS version, etl_date FROM raw_trades WHERE etl_date IS NOT NULL
)
SELECT a.trade_id, a.version, a.etl_date, max(b.version) AS higher_seen
FROM k a JOIN k b ON a.trade_id = b.trade_id AND b.etl_date < a.etl_date AND b.version > a.version
GROUP BY a.trade_id, a.version, a.etl_date"""

AMENDMENT_ACTIVITY_SQL = f"""SELECT trade_id, count(DISTINCT version) AS versions, count(*) AS deliveries,
  max(version) AS max_version, min(etl_date) AS first_etl_date, max(etl_date) AS last_etl_date
FROM (SELECT {_CLEAN_ID} AS trade_id, {_CLEAN_VERSION} AS version, etl_date FROM raw_trades) GROUP BY trade_id"""

TOP_RESENT_TRADES_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY rows DESC, trade_id ASC) AS INTEGER) AS rank, trade_id, rows
FROM (SELECT {_CLEAN_ID} AS trade_id, count(*) AS rows FROM raw_trades GROUP BY 1)
ORDER BY rows DESC, trade_id ASC LIMIT 10"""

MATURITY_LADDER_SQL = """SELECT CAST(date_trunc('month', maturity_date) AS DATE) AS maturity_month, currency,
  count(*) AS trades, CAST(sum(notional) AS DECIMAL(28,2)) AS notional
FROM valid_trades WHERE trade_status = 'ACTIVE' GROUP BY ALL"""

FILE_DATE_SQL = """SELECT file_id, file_name,
  CAST(try_strptime(nullif(regexp_extract(file_name, 'trades_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''), '%Y-%m-%d') AS DATE) AS etl_date
FROM landed_files"""

LOAD_ONCE_SQL = """SELECT file_id, file_name FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, file_id) AS rn FROM landed_files
) f WHERE rn = 1 AND file_name NOT IN (SELECT source_file FROM raw_trades WHERE source_file IS NOT NULL)"""

BATCH_PRESENCE_SQL = """WITH names AS (
  SELECT source_file AS file_name FROM raw_trades
  UNION SELECT file_name FROM landed_files WHERE file_id IN (SELECT file_id FROM file_lines)
)
SELECT d.etl_date, bool_or(n.file_name IS NOT NULL) AS present
FROM (SELECT DISTINCT etl_date FROM run_schedule WHERE etl_date IS NOT NULL) d
LEFT JOIN names n ON n.file_name IN ('trades_' || strftime(d.etl_date, '%Y-%m-%d') || '.csv',
                                     'trades_' || strftime(d.etl_date, '%Y-%m-%d') || '.csv.gz')
GROUP BY d.etl_date"""

RUN_OUTCOME_SQL = f"""{_RUN}, {ANNOTATED_CTE}, {KEPT_CTE}, {NEW_REJECTIONS_CTE}, after_valid AS (
  SELECT CASE WHEN maturity_date < p.a THEN 'EXPIRED' ELSE trade_status END AS trade_status FROM (
    SELECT {VALID_COLS} FROM valid_trades v WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.trade_id = v.trade_id)
    UNION ALL SELECT {VALID_COLS} FROM kept
  ), p
), after_rejected AS (
  SELECT trade_id FROM rejected_trades r
  WHERE NOT EXISTS (SELECT 1 FROM new_rejections n WHERE n.trade_id = r.trade_id AND n.version = r.version)
  UNION ALL SELECT trade_id FROM new_rejections
)
SELECT 'Active' AS status, (SELECT count(*) FROM after_valid WHERE trade_status = 'ACTIVE') AS count
UNION ALL SELECT 'Expired', (SELECT count(*) FROM after_valid WHERE trade_status = 'EXPIRED')
UNION ALL SELECT 'Rejected', (SELECT count(*) FROM after_rejected)"""

LANDING_INVENTORY_SQL = """WITH lines AS (
  SELECT DISTINCT ON (file_id, line_no) file_id, line_no, text FROM file_lines
), sizes AS (
  SELECT file_id, count(*) AS line_count,
    count(*) FILTER (WHERE line_no > 1 AND regexp_replace(text, '\\r$', '') <> '') AS data_rows
  FROM lines GROUP BY file_id
)
SELECT f.file_id, f.file_name,
  CAST(try_strptime(nullif(regexp_extract(f.file_name, 'trades_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''), '%Y-%m-%d') AS DATE) AS name_date,
  coalesce(s.line_count, 0) AS line_count, coalesce(s.data_rows, 0) AS data_rows,
  row_number() OVER (PARTITION BY f.file_name ORDER BY f.arrived_at, f.file_id) = 1 AS first_arrival,
  f.file_name IN (SELECT source_file FROM raw_trades WHERE source_file IS NOT NULL) AS already_loaded
FROM landed_files f LEFT JOIN sizes s USING (file_id)"""

STATE_DIFF_SQL = f"""{_RUN}, {ANNOTATED_CTE}, {KEPT_CTE}, after AS (
  SELECT trade_id, version FROM valid_trades v WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.trade_id = v.trade_id)
  UNION ALL SELECT trade_id, version FROM kept
)
SELECT a.trade_id,
  CASE
    WHEN b.trade_id IS NULL THEN 'inserted'
    WHEN k.trade_id IS NOT NULL THEN 'replaced'
    WHEN b.trade_status = 'ACTIVE' AND b.maturity_date < p.a THEN 'expired'
    ELSE 'unchanged'
  END AS change,
  b.version AS old_version, a.version AS new_version
FROM after a CROSS JOIN p
LEFT JOIN valid_trades b ON b.trade_id = a.trade_id
LEFT JOIN kept k ON k.trade_id = a.trade_id"""

STREAM_FEED_COUNTS_SQL = f"""SELECT etl_date, {_text('currency', 'USD')} AS currency, count(*) AS rows
FROM raw_trades GROUP BY ALL"""

STREAM_VALIDITY_COUNTS_SQL = f"""SELECT etl_date,
  CASE WHEN m IS NULL THEN 'INVALID_MATURITY_DATE' WHEN m < e THEN 'MATURITY_BEFORE_EXECUTION' ELSE 'PASSES' END AS outcome,
  count(*) AS rows
FROM (SELECT etl_date, {_date('maturity_date')} AS m, coalesce({_date('execution_date')}, etl_date) AS e FROM raw_trades)
GROUP BY ALL"""

STREAM_LATEST_DELIVERY_SQL = DEDUP_LATEST_DELIVERY_SQL

"""The delivery-file queries restated as DuckDB SQL over the listing, manifest and line tables.

Tests run these statements with DuckDB over the same Parquet tables and
compare the rows with the Spark jobs.
"""

FILE_DISCOVERY_SQL = r"""
WITH b AS (
  SELECT path, length, string_split(path, '/') AS parts FROM landed_files
  WHERE starts_with(path, 'landing/') AND len(string_split(path, '/')) >= 3 AND ends_with(path, '.zst'))
SELECT 'landing/' || parts[2] AS directory, false AS recursive, path, length FROM b WHERE len(parts) = 3
UNION ALL
SELECT 'landing/' || parts[2] AS directory, true AS recursive, path, length FROM b"""

CSV_OUTPUT_NAMES_SQL = r"""
WITH b AS (
  SELECT path, regexp_replace(substr(path, 9), '\.zst$', '') AS stem FROM landed_files
  WHERE starts_with(path, 'landing/') AND len(string_split(path, '/')) >= 3 AND ends_with(path, '.zst'))
SELECT path AS input_path,
       'converted/' || CASE WHEN ends_with(stem, '.csv') THEN stem ELSE stem || '.csv' END AS output_path
FROM b"""

DELIVERY_AUDIT_SQL = r"""
WITH e AS (
  SELECT job_id, f.filename AS filename, f.size AS manifest_size, f.hash AS h,
         'landing/' || job_id || '/' || f.filename AS p
  FROM (SELECT job_id, unnest(files) AS f FROM deliveries)),
l AS (SELECT path AS p, length AS landed_length, sha256 FROM landed_files
      WHERE starts_with(path, 'landing/') AND len(string_split(path, '/')) >= 3)
SELECT coalesce(e.job_id, string_split(l.p, '/')[2]) AS job_id,
       coalesce(e.filename, substr(l.p, length('landing/' || string_split(l.p, '/')[2]) + 2)) AS filename,
       e.manifest_size, l.landed_length,
       CASE WHEN e.job_id IS NULL THEN 'unexpected'
            WHEN l.landed_length IS NULL THEN 'missing'
            WHEN l.landed_length <> e.manifest_size THEN 'size_mismatch'
            WHEN l.sha256 IS NULL THEN 'unverified'
            WHEN lower(l.sha256) <> lower(regexp_replace(e.h, '^sha256:', '')) THEN 'hash_mismatch'
            ELSE 'ok' END AS status
FROM e FULL OUTER JOIN l ON e.p = l.p"""

_LINES = r"""
WITH l AS (
  SELECT path, line_no, line,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\r$', '') END AS t
  FROM csv_lines)
"""

RAW_BAR_INGEST_SQL = _LINES + r""",
f AS (
  SELECT path, line_no, string_split(t, ',') AS fs FROM l
  WHERE t <> '' AND t <> 'ts_event,rtype,publisher_id,instrument_id,open,high,low,close,volume,symbol'),
g AS (
  SELECT path, line_no, len(fs) AS n,
         [nullif(regexp_replace(x, '^"(.*)"$', '\1'), '') for x in fs] AS v FROM f),
t AS (
  SELECT path, line_no, n, v,
    v[1] AS ts_event,
    CASE WHEN regexp_full_match(v[2], '-?\d+') THEN try_cast(v[2] AS INTEGER) END AS rtype,
    CASE WHEN regexp_full_match(v[3], '-?\d+') THEN try_cast(v[3] AS INTEGER) END AS publisher_id,
    CASE WHEN regexp_full_match(v[4], '-?\d+') THEN try_cast(v[4] AS BIGINT) END AS instrument_id,
    CASE WHEN regexp_full_match(v[5], '-?\d+(\.\d+)?') THEN try_cast(v[5] AS DECIMAL(12,2)) END AS open,
    CASE WHEN regexp_full_match(v[6], '-?\d+(\.\d+)?') THEN try_cast(v[6] AS DECIMAL(12,2)) END AS high,
    CASE WHEN regexp_full_match(v[7], '-?\d+(\.\d+)?') THEN try_cast(v[7] AS DECIMAL(12,2)) END AS low,
    CASE WHEN regexp_full_match(v[8], '-?\d+(\.\d+)?') THEN try_cast(v[8] AS DECIMAL(12,2)) END AS close,
    CASE WHEN regexp_full_match(v[9], '-?\d+') THEN try_cast(v[9] AS BIGINT) END AS volume,
    v[10] AS symbol
  FROM g)
SELECT path AS source_file, line_no, ts_event, rtype, publisher_id, instrument_id, open, high, low,
       close, volume, symbol
FROM t
WHERE n = 10 AND (v[2] IS NULL OR rtype IS NOT NULL) AND (v[3] IS NULL OR publisher_id IS NOT NULL)
  AND (v[4] IS NULL OR instrument_id IS NOT NULL) AND (v[5] IS NULL OR open IS NOT NULL)
  AND (v[6] IS NULL OR high IS NOT NULL) AND (v[7] IS NULL OR low IS NOT NULL)
  AND (v[8] IS NULL OR close IS NOT NULL) AND (v[9] IS NULL OR volume IS NOT NULL)"""

DATASET_PROFILE_SQL = _LINES + r"""
SELECT path,
       count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> '')::BIGINT AS row_count,
       len(string_split(max(t) FILTER (WHERE line_no = 1), ','))::INTEGER AS column_count,
       string_split(max(t) FILTER (WHERE line_no = 1), ',') AS column_names
FROM l GROUP BY path"""

PREVIEW_SQL = _LINES + r""",
h AS (SELECT path, t AS header FROM l WHERE line_no = 1),
d AS (SELECT l.path, l.line_no, l.line FROM l LEFT JOIN h ON l.path = h.path
      WHERE l.line_no > 1 AND regexp_replace(l.line, '\r$', '') <> ''
        AND (h.header IS NULL OR regexp_replace(l.line, '\r$', '') <> h.header))
SELECT path, line_no, line FROM d
QUALIFY row_number() OVER (PARTITION BY path ORDER BY line_no) <= 5"""

BARS_CSV_EXPORT_SQL = "SELECT * FROM minute_bars"

_PARSED = _LINES + r""",
f AS (
  SELECT path, line_no, line, t, string_split(t, ',') AS fs FROM l),
g AS (
  SELECT path, line_no, line, t, len(fs) AS n,
         [nullif(regexp_replace(x, '^"(.*)"$', '\1'), '') for x in fs] AS v FROM f),
c AS (
  SELECT *,
    CASE WHEN t = '' OR t = 'ts_event,rtype,publisher_id,instrument_id,open,high,low,close,volume,symbol'
         THEN NULL
         WHEN n <> 10 THEN 'field_count'
         WHEN v[2] IS NOT NULL AND NOT coalesce(regexp_full_match(v[2], '-?\d+') AND try_cast(v[2] AS INTEGER) IS NOT NULL, false) THEN 'bad_rtype'
         WHEN v[3] IS NOT NULL AND NOT coalesce(regexp_full_match(v[3], '-?\d+') AND try_cast(v[3] AS INTEGER) IS NOT NULL, false) THEN 'bad_publisher_id'
         WHEN v[4] IS NOT NULL AND NOT coalesce(regexp_full_match(v[4], '-?\d+') AND try_cast(v[4] AS BIGINT) IS NOT NULL, false) THEN 'bad_instrument_id'
         WHEN v[5] IS NOT NULL AND NOT coalesce(regexp_full_match(v[5], '-?\d+(\.\d+)?') AND try_cast(v[5] AS DECIMAL(12,2)) IS NOT NULL, false) THEN 'bad_open'
         WHEN v[6] IS NOT NULL AND NOT coalesce(regexp_full_match(v[6], '-?\d+(\.\d+)?') AND try_cast(v[6] AS DECIMAL(12,2)) IS NOT NULL, false) THEN 'bad_high'
         WHEN v[7] IS NOT NULL AND NOT coalesce(regexp_full_match(v[7], '-?\d+(\.\d+)?') AND try_cast(v[7] AS DECIMAL(12,2)) IS NOT NULL, false) THEN 'bad_low'
         WHEN v[8] IS NOT NULL AND NOT coalesce(regexp_full_match(v[8], '-?\d+(\.\d+)?') AND try_cast(v[8] AS DECIMAL(12,2)) IS NOT NULL, false) THEN 'bad_close'
         WHEN v[9] IS NOT NULL AND NOT coalesce(regexp_full_match(v[9], '-?\d+') AND try_cast(v[9] AS BIGINT) IS NOT NULL, false) THEN 'bad_volume'
    END AS reason,
    (t = '' OR t = 'ts_event,rtype,publisher_id,instrument_id,open,high,low,close,volume,symbol') AS skipped
  FROM g)
"""

INGEST_QUARANTINE_SQL = _PARSED + "SELECT path, line_no, line, reason FROM c WHERE reason IS NOT NULL"

INGEST_FILE_COUNTS_SQL = _PARSED + """
SELECT path,
       count(*) FILTER (WHERE NOT skipped AND reason IS NULL)::BIGINT AS kept,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS rejected,
       count(*) FILTER (WHERE skipped)::BIGINT AS skipped
FROM c GROUP BY path"""

RAW_TABLE_LOAD_SQL = """
SELECT 'ohlcv_1m' AS table_name, count(*)::BIGINT AS row_count FROM minute_bars
UNION ALL SELECT 'symbology', count(*)::BIGINT FROM symbology"""

-- Per arrival day: records, nulls, headers, strict accepts and rejects, lenient keeps.
WITH flags AS (
  SELECT CAST(ingest_ts AS DATE) AS day, value IS NULL AS is_null,
    coalesce(contains(value, 'userId'), false) AS is_header,
    string_split(replace(value, '"', ''), ',') AS f, string_split(value, ',') AS g, value
  FROM rating_feed
), typed AS (
  SELECT day, is_null, is_header,
    coalesce(NOT is_null AND NOT is_header
      AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
      AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
      AND isfinite(TRY_CAST(regexp_extract(f[3], '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS FLOAT))
      AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL, false) AS accepted,
    coalesce(isfinite(TRY_CAST(regexp_extract(g[3], '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS FLOAT))
      AND g[2] IS NOT NULL, false) AS kept
  FROM flags
)
SELECT day, count(*) AS records, sum(CAST(is_null AS BIGINT)) AS nulls, sum(CAST(is_header AS BIGINT)) AS headers,
  sum(CAST(accepted AS BIGINT)) AS accepted,
  count(*) - sum(CAST(is_null AS BIGINT)) - sum(CAST(is_header AS BIGINT)) - sum(CAST(accepted AS BIGINT)) AS rejected,
  sum(CAST(kept AS BIGINT)) AS lenient_kept
FROM typed GROUP BY day

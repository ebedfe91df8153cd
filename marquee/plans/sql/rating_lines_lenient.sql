-- Lenient rating records: text ids, a finite decimal rating, timestamp not read.
WITH recs AS (
  SELECT "offset", string_split(value, ',') AS f FROM rating_feed WHERE value IS NOT NULL
), typed AS (
  SELECT "offset", f[1] AS uid, f[2] AS mid,
    TRY_CAST(regexp_extract(f[3], '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS FLOAT) AS rt
  FROM recs
)
SELECT "offset", uid, mid, rt FROM typed WHERE rt IS NOT NULL AND isfinite(rt) AND mid IS NOT NULL

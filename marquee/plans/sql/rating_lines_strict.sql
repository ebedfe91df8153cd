-- Typed ratings from rating records: four numeric fields required, extras ignored.
WITH recs AS (
  SELECT "offset", string_split(replace(value, '"', ''), ',') AS f
  FROM rating_feed
  WHERE value IS NOT NULL AND NOT contains(value, 'userId')
), typed AS (
  SELECT "offset",
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS userId,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS movieId,
    TRY_CAST(regexp_extract(f[3], '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS FLOAT) AS rating,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS "timestamp"
  FROM recs
)
SELECT "offset", userId, movieId, rating, "timestamp"
FROM typed
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND isfinite(rating)
  AND "timestamp" IS NOT NULL

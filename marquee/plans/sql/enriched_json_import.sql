-- Denormalized rating records bound by field name; records of the wrong JSON types,
-- non-objects and null or non-finite ratings are left out.
WITH typed AS (
  SELECT "offset", ingest_ts, key, value,
    CASE WHEN json_valid(value) THEN json_type(value, '$.movieId') END AS t_movie, CASE WHEN json_valid(value) THEN json_type(value, '$.title') END AS t_title,
    CASE WHEN json_valid(value) THEN json_type(value, '$.year') END AS t_year, CASE WHEN json_valid(value) THEN json_type(value, '$.genres') END AS t_genres,
    CASE WHEN json_valid(value) THEN json_type(value, '$.userId') END AS t_user, CASE WHEN json_valid(value) THEN json_type(value, '$.rating') END AS t_rating,
    CASE WHEN json_valid(value) THEN json_type(value, '$.timestamp') END AS t_ts
  FROM enriched_feed
  WHERE value IS NOT NULL AND json_valid(value) AND CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT'
)
SELECT "offset", ingest_ts,
  CASE WHEN octet_length(key) = 8 THEN CAST(CAST('0x' || hex(key) AS UBIGINT) AS BIGINT) END AS key_id,
  CAST(CASE WHEN json_valid(value) THEN value ->> '$.movieId' END AS BIGINT) AS movieId,
  CASE WHEN json_valid(value) THEN value ->> '$.title' END AS title, CASE WHEN json_valid(value) THEN value ->> '$.year' END AS year, CASE WHEN json_valid(value) THEN value ->> '$.genres' END AS genres,
  CAST(CASE WHEN json_valid(value) THEN value ->> '$.userId' END AS BIGINT) AS userId,
  CAST(CASE WHEN json_valid(value) THEN value ->> '$.rating' END AS FLOAT) AS rating,
  CAST(CASE WHEN json_valid(value) THEN value ->> '$.timestamp' END AS BIGINT) AS "timestamp"
FROM typed
WHERE coalesce(t_movie, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND coalesce(t_user, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND coalesce(t_ts, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND coalesce(t_title, 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(t_year, 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(t_genres, 'NULL') IN ('NULL', 'VARCHAR')
  AND t_rating IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND isfinite(CAST(CASE WHEN json_valid(value) THEN value ->> '$.rating' END AS FLOAT))

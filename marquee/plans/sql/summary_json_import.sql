-- Summary changelog records bound by field name; a null value is a tombstone.
WITH typed AS (
  SELECT "offset", key, value,
    CASE WHEN json_valid(value) THEN json_type(value, '$.movieId') END AS t_movie, CASE WHEN json_valid(value) THEN json_type(value, '$.year') END AS t_year,
    CASE WHEN json_valid(value) THEN json_type(value, '$.title') END AS t_title, CASE WHEN json_valid(value) THEN json_type(value, '$.ratingCount') END AS t_count,
    CASE WHEN json_valid(value) THEN json_type(value, '$.ratingTotal') END AS t_total
  FROM summary_feed
  WHERE value IS NULL OR (json_valid(value) AND CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT')
)
SELECT "offset", CAST(CAST('0x' || hex(key) AS UBIGINT) AS BIGINT) AS key_id, value IS NULL AS tombstone,
  CAST(CASE WHEN json_valid(value) THEN value ->> '$.movieId' END AS BIGINT) AS movieId, CASE WHEN json_valid(value) THEN value ->> '$.year' END AS year, CASE WHEN json_valid(value) THEN value ->> '$.title' END AS title,
  CAST(CASE WHEN json_valid(value) THEN value ->> '$.ratingCount' END AS BIGINT) AS ratingCount, CAST(CASE WHEN json_valid(value) THEN value ->> '$.ratingTotal' END AS DOUBLE) AS ratingTotal
FROM typed
WHERE value IS NULL OR (
  coalesce(t_movie, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND coalesce(t_year, 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(t_title, 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(t_count, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND coalesce(t_total, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))

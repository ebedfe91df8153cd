-- needs: enriched_json_import
-- Count and total per movie key; title and year are the latest non-null values.
SELECT key_id AS movieId,
  arg_max(year, "offset") FILTER (WHERE year IS NOT NULL) AS year,
  arg_max(title, "offset") FILTER (WHERE title IS NOT NULL) AS title,
  count(*) AS ratingCount, sum(CAST(rating AS DOUBLE)) AS ratingTotal
FROM enriched_json_import WHERE key_id IS NOT NULL AND movieId IS NOT NULL
GROUP BY key_id

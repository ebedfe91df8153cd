-- needs: enriched_json_import
-- Running count, total and latest non-null title and year per movie key.
SELECT "offset", key_id AS movieId,
  last_value(year IGNORE NULLS) OVER w AS year,
  last_value(title IGNORE NULLS) OVER w AS title,
  count(*) OVER w AS ratingCount,
  sum(CAST(rating AS DOUBLE)) OVER w AS ratingTotal
FROM enriched_json_import
WHERE key_id IS NOT NULL AND movieId IS NOT NULL
WINDOW w AS (PARTITION BY key_id ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)

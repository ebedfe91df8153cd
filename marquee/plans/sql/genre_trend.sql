-- needs: enriched_json_import
-- Count, total and average rating per genre and Monday-based week of rating time.
WITH g AS (
  SELECT DISTINCT "offset", rating, "timestamp", unnest(string_split(genres, '|')) AS genre
  FROM enriched_json_import WHERE movieId IS NOT NULL AND genres IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT genre, DATE '1970-01-01' + CAST(floor(("timestamp" - 345600) / 604800) * 7 + 4 AS INTEGER) AS week,
  count(*) AS ratingCount, sum(CAST(rating AS DOUBLE)) AS ratingTotal, avg(CAST(rating AS DOUBLE)) AS average
FROM g WHERE genre <> '' AND genre <> '-' GROUP BY 1, 2

-- needs: enriched_json_import
-- Count, total and average rating per genre.
WITH g AS (
  SELECT DISTINCT "offset", rating, unnest(string_split(genres, '|')) AS genre
  FROM enriched_json_import WHERE movieId IS NOT NULL AND genres IS NOT NULL
)
SELECT genre, count(*) AS ratingCount, sum(CAST(rating AS DOUBLE)) AS ratingTotal,
  sum(CAST(rating AS DOUBLE)) / count(*) AS average
FROM g WHERE genre <> '' AND genre <> '-' GROUP BY genre

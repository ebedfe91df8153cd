-- needs: enriched_json_import
-- Ten genres with most ratings; a rating counts once per distinct genre of its movie.
WITH g AS (
  SELECT DISTINCT "offset", rating, unnest(string_split(genres, '|')) AS genre
  FROM enriched_json_import WHERE movieId IS NOT NULL AND genres IS NOT NULL
), totals AS (
  SELECT genre, count(*) AS ratingCount, sum(CAST(rating AS DOUBLE)) AS ratingTotal
  FROM g WHERE genre <> '' AND genre <> '-' GROUP BY genre
)
SELECT CAST(row_number() OVER (ORDER BY ratingCount DESC, genre) AS INTEGER) AS rank, genre, ratingCount, ratingTotal
FROM totals ORDER BY ratingCount DESC, genre LIMIT 10

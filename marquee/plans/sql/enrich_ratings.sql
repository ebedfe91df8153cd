-- needs: rating_lines_strict, movie_lines_clean
-- Ratings joined to the current cleaned catalog (latest line per movie).
WITH catalog AS (
  SELECT movieId, title, year, genres
  FROM (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY "offset" DESC) AS rn FROM movie_lines_clean)
  WHERE rn = 1
)
SELECT r."offset", r.movieId, c.title, c.year, c.genres, r.userId, r.rating, r."timestamp"
FROM rating_lines_strict r JOIN catalog c ON r.movieId = c.movieId

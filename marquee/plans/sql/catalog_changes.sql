-- needs: movie_lines_clean
-- Cleaned catalog lines whose title, year or genres differ from the movie's previous line.
WITH v AS (
  SELECT *, lag(title) OVER w AS title_before, lag(year) OVER w AS year_before,
    lag(genres) OVER w AS genres_before, lag("offset") OVER w AS prev_offset
  FROM movie_lines_clean
  WINDOW w AS (PARTITION BY movieId ORDER BY "offset")
)
SELECT "offset", movieId, ingest_ts AS changed_at, title_before, title, year_before, year, genres_before, genres
FROM v
WHERE prev_offset IS NOT NULL
  AND (title IS DISTINCT FROM title_before OR year IS DISTINCT FROM year_before OR genres IS DISTINCT FROM genres_before)

-- needs: rating_lines_strict, movie_lines_compat, catalog_latest_table
-- Strict ratings of catalogued movies keyed by arrival milliseconds, user and movie,
-- with the catalog's labels; the highest offset per key is current.
WITH keyed AS (
  SELECT s."offset",
    concat('-', CAST(CAST(floor(epoch_us(f.ingest_ts) / 1000) AS BIGINT) AS VARCHAR), '-', CAST(s.userId AS VARCHAR), '-', CAST(s.movieId AS VARCHAR)) AS row_key,
    CAST(s.userId AS VARCHAR) AS uid, CAST(s.movieId AS VARCHAR) AS mid, s.rating AS rt, c.title, c.year, c.genres
  FROM rating_lines_strict s JOIN rating_feed f ON f."offset" = s."offset"
  JOIN catalog_latest_table c ON c.movieId = s.movieId
)
SELECT row_key, uid, mid, rt, title, year, genres
FROM (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY "offset" DESC) AS rn FROM keyed)
WHERE rn = 1

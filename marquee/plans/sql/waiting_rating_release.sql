-- needs: rating_lines_strict, movie_lines_compat
-- Ratings that arrived before the first version of their movie, with that version.
WITH r AS (
  SELECT s.*, f.ingest_ts FROM rating_lines_strict s JOIN rating_feed f ON f."offset" = s."offset"
), v AS (
  SELECT c.*, m.ingest_ts,
    row_number() OVER (PARTITION BY c.movieId ORDER BY m.ingest_ts, c."offset" DESC) AS rn
  FROM movie_lines_compat c JOIN movie_feed m ON m."offset" = c."offset"
)
SELECT r."offset", r.movieId, v.title, v.year, v.genres, r.userId, r.rating, r."timestamp", v.ingest_ts AS released_at
FROM r JOIN v ON v.movieId = r.movieId AND v.rn = 1 AND r.ingest_ts < v.ingest_ts

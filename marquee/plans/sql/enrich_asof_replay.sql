-- needs: rating_lines_strict, movie_lines_compat
-- Each rating joined to the latest catalog version of its movie that arrived at or
-- before it (ties in arrival time go to the higher offset).
WITH r AS (
  SELECT s.*, f.ingest_ts FROM rating_lines_strict s JOIN rating_feed f ON f."offset" = s."offset"
), v AS (
  SELECT c.*, m.ingest_ts FROM movie_lines_compat c JOIN movie_feed m ON m."offset" = c."offset"
), latest AS (
  SELECT movieId, ingest_ts, arg_max(title, "offset") AS title, arg_max(year, "offset") AS year,
    arg_max(genres, "offset") AS genres
  FROM v GROUP BY movieId, ingest_ts
)
SELECT r."offset", r.movieId, l.title, l.year, l.genres, r.userId, r.rating, r."timestamp"
FROM r ASOF JOIN latest l ON r.movieId = l.movieId AND r.ingest_ts >= l.ingest_ts

-- needs: rating_lines_strict, movie_lines_clean
-- Ten steepest rises per day, from a scan of the fourteen days up to each one.
WITH counts AS (
  SELECT s.movieId, CAST(f.ingest_ts AS DATE) AS day, count(*) AS n
  FROM rating_lines_strict s JOIN rating_feed f ON f."offset" = s."offset" GROUP BY ALL
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM counts
), weeks AS (
  SELECT d.day, c.movieId,
    CAST(coalesce(sum(c.n) FILTER (c.day > d.day - 7), 0) AS BIGINT) AS recent,
    CAST(coalesce(sum(c.n) FILTER (c.day <= d.day - 7), 0) AS BIGINT) AS previous
  FROM days d JOIN counts c ON c.day <= d.day AND c.day > d.day - 14 GROUP BY ALL
), ranked AS (
  SELECT *, recent - previous AS rise,
    row_number() OVER (PARTITION BY day ORDER BY recent - previous DESC, recent DESC, movieId) AS rank
  FROM weeks WHERE recent > previous
), catalog AS (
  SELECT movieId, title
  FROM (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY "offset" DESC) AS rn FROM movie_lines_clean)
  WHERE rn = 1
)
SELECT r.day, CAST(r.rank AS INTEGER) AS rank, r.movieId, c.title, r.recent, r.previous, r.rise
FROM ranked r LEFT JOIN catalog c ON c.movieId = r.movieId WHERE r.rank <= 10

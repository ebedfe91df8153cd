-- needs: rating_lines_strict
-- Each rating once, with its month and whether it is the user's newest one of the movie.
WITH once AS (
  SELECT min("offset") AS "offset", userId, movieId, rating, "timestamp" FROM rating_lines_strict
  GROUP BY userId, movieId, rating, "timestamp"
), timed AS (
  SELECT *, CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
    THEN TIMESTAMP '1970-01-01' + to_seconds("timestamp") END AS rated_at
  FROM once
)
SELECT "offset", userId, movieId, rating, "timestamp", rated_at, strftime(rated_at, '%Y-%m') AS month,
  row_number() OVER (PARTITION BY userId, movieId ORDER BY "timestamp" DESC, "offset" DESC) = 1 AS is_current
FROM timed

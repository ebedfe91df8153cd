-- needs: movie_lines_clean
-- Five best averaged ratings per user among valid current store cells, with titles.
WITH cur AS (
  SELECT uid, mid, rt
  FROM (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY batch_id DESC, write_seq DESC) AS rn
        FROM rating_store)
  WHERE rn = 1
), valid AS (
  SELECT CAST(uid AS BIGINT) AS userId, CAST(mid AS BIGINT) AS movieId, rt
  FROM cur
  WHERE regexp_full_match(uid, '[0-9]+') AND regexp_full_match(mid, '[0-9]+')
    AND TRY_CAST(uid AS BIGINT) <= 2147483647 AND TRY_CAST(mid AS BIGINT) <= 2147483647 AND isfinite(rt)
), pairs AS (
  SELECT userId, movieId, avg(CAST(rt AS DOUBLE)) AS score FROM valid GROUP BY userId, movieId
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY score DESC, movieId) AS rank FROM pairs
), catalog AS (
  SELECT movieId, title
  FROM (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY "offset" DESC) AS rn FROM movie_lines_clean)
  WHERE rn = 1
)
SELECT r.userId, CAST(r.rank AS INTEGER) AS rank, r.movieId, r.score, c.title
FROM ranked r LEFT JOIN catalog c ON c.movieId = r.movieId
WHERE r.rank <= 5

-- Ten most similar audiences per movie among pairs with three shared users or more.
WITH cur AS (
  SELECT uid, mid, rt
  FROM (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY batch_id DESC, write_seq DESC) AS rn
        FROM rating_store)
  WHERE rn = 1
), likes AS (
  SELECT CAST(uid AS BIGINT) AS userId, CAST(mid AS BIGINT) AS movieId
  FROM cur
  WHERE regexp_full_match(uid, '[0-9]+') AND regexp_full_match(mid, '[0-9]+')
    AND TRY_CAST(uid AS BIGINT) <= 2147483647 AND TRY_CAST(mid AS BIGINT) <= 2147483647 AND isfinite(rt)
  GROUP BY ALL HAVING avg(CAST(rt AS DOUBLE)) >= 4
), audience AS (
  SELECT movieId, count(*) AS n FROM likes GROUP BY movieId
), shared AS (
  SELECT a.movieId, b.movieId AS relatedId, count(*) AS shared
  FROM likes a JOIN likes b ON a.userId = b.userId AND a.movieId <> b.movieId
  GROUP BY ALL HAVING count(*) >= 3
), scored AS (
  SELECT s.*, s.shared / CAST(x.n + y.n - s.shared AS DOUBLE) AS similarity
  FROM shared s JOIN audience x ON x.movieId = s.movieId JOIN audience y ON y.movieId = s.relatedId
)
SELECT movieId, CAST(rank AS INTEGER) AS rank, relatedId, shared, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, shared DESC, relatedId) AS rank FROM scored)
WHERE rank <= 10

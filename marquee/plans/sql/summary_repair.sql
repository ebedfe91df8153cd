-- needs: enriched_json_import, summary_changelog_latest
-- Movies whose published summary differs from a recount in which redelivered ratings count once.
WITH once AS (
  SELECT * FROM enriched_json_import WHERE key_id IS NOT NULL AND movieId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key_id, userId, rating, "timestamp" ORDER BY "offset" DESC) = 1
), counted AS (
  SELECT key_id AS movieId,
    arg_max(year, "offset") FILTER (WHERE year IS NOT NULL) AS year,
    arg_max(title, "offset") FILTER (WHERE title IS NOT NULL) AS title,
    count(*) AS ratingCount, sum(CAST(rating AS DOUBLE)) AS ratingTotal
  FROM once GROUP BY key_id
)
SELECT coalesce(c.movieId, p.movieId) AS movieId, c.movieId IS NULL AS tombstone, c.year, c.title, c.ratingCount, c.ratingTotal
FROM counted c FULL JOIN summary_changelog_latest p ON c.movieId = p.movieId
WHERE c.movieId IS NULL OR p.movieId IS NULL
  OR c.year IS DISTINCT FROM p.year OR c.title IS DISTINCT FROM p.title OR c.ratingCount IS DISTINCT FROM p.ratingCount
  OR p.ratingTotal IS NULL OR abs(c.ratingTotal - p.ratingTotal) > 1e-9 * greatest(abs(c.ratingTotal), abs(p.ratingTotal))

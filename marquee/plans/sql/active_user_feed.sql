-- needs: rating_lines_strict
-- The ten users with most ratings since 2026-03-01, with their latest rating time.
SELECT CAST(row_number() OVER (ORDER BY ratingCount DESC, userId) AS INTEGER) AS rank,
  userId, ratingCount, lastTimestamp
FROM (
  SELECT userId, count(*) AS ratingCount, max("timestamp") AS lastTimestamp
  FROM rating_lines_strict WHERE "timestamp" >= 1772323200 GROUP BY userId
)
ORDER BY ratingCount DESC, userId LIMIT 10

-- needs: rating_lines_strict
-- Per user: count, total and first and last rating time.
SELECT userId, count(*) AS ratingCount, sum(CAST(rating AS DOUBLE)) AS ratingTotal,
  min("timestamp") AS firstTimestamp, max("timestamp") AS lastTimestamp
FROM rating_lines_strict GROUP BY userId

-- needs: enriched_json_import
-- Each movie's ratings folded into one record with the latest timestamp and user 0.
SELECT movieId, arg_min(title, "offset") AS title, arg_min(year, "offset") AS year,
  arg_min(genres, "offset") AS genres, CAST(0 AS BIGINT) AS userId,
  CAST(sum(CAST(rating AS DOUBLE)) AS FLOAT) AS rating, max("timestamp") AS "timestamp"
FROM enriched_json_import WHERE movieId IS NOT NULL GROUP BY movieId

-- needs: rating_lines_strict, movie_lines_compat, catalog_latest_table, rating_denormalize_stream
-- Count and total per movie of the denormalized ratings, with the compat title and year.
SELECT movieId, any_value(year) AS year, any_value(title) AS title,
  count(*) AS ratingCount, sum(CAST(rating AS DOUBLE)) AS ratingTotal
FROM rating_denormalize_stream GROUP BY movieId

-- needs: rating_lines_strict, movie_lines_clean, enrich_ratings
-- Count and total of matched ratings per movie, with the catalog's title and year.
SELECT movieId, any_value(year) AS year, any_value(title) AS title,
  count(*) AS ratingCount, sum(CAST(rating AS DOUBLE)) AS ratingTotal
FROM enrich_ratings GROUP BY movieId

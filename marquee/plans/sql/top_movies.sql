-- needs: enriched_json_import, rating_summary
-- Ten best movies by average rating among those with at least 20 ratings.
SELECT CAST(row_number() OVER (ORDER BY average DESC, ratingCount DESC, movieId) AS INTEGER) AS rank,
  movieId, title, year, ratingCount, ratingTotal, average
FROM (SELECT *, ratingTotal / ratingCount AS average FROM rating_summary WHERE ratingCount >= 20)
ORDER BY average DESC, ratingCount DESC, movieId LIMIT 10

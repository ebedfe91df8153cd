-- needs: rating_lines_strict, movie_lines_clean
-- Valid ratings whose movie has no catalog line.
SELECT r."offset", r.userId, r.movieId, r.rating, r."timestamp"
FROM rating_lines_strict r
WHERE NOT EXISTS (SELECT 1 FROM movie_lines_clean c WHERE c.movieId = r.movieId)

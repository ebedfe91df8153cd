-- needs: rating_lines_strict
-- Number of ratings of each value per movie.
SELECT movieId, rating, count(*) AS count FROM rating_lines_strict GROUP BY movieId, rating

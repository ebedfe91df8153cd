-- needs: movie_lines_compat
-- Per movie, the compat-parsed line with the highest offset.
SELECT movieId, title, year, genres
FROM (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY "offset" DESC) AS rn FROM movie_lines_compat)
WHERE rn = 1

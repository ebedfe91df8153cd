-- needs: rating_lines_strict, movie_lines_compat, catalog_latest_table
-- Strictly parsed ratings joined to the latest compat-parsed catalog.
SELECT r."offset", r.movieId, c.title, c.year, c.genres, r.userId, r.rating, r."timestamp"
FROM rating_lines_strict r JOIN catalog_latest_table c ON r.movieId = c.movieId

-- needs: rating_lines_strict, movie_lines_clean, enrich_ratings
-- Enriched ratings after a JSON round trip: unchanged.
SELECT movieId, title, year, genres, userId, rating, "timestamp" FROM enrich_ratings

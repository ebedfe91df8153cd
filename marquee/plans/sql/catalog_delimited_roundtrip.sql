-- needs: rating_lines_strict, movie_lines_clean, enrich_ratings
-- Enriched ratings after a "##" text round trip: the rating keeps two decimals.
SELECT movieId, userId, title, year, CAST(round(CAST(rating AS DOUBLE), 2) AS FLOAT) AS rating, "timestamp", genres
FROM enrich_ratings

-- needs: movie_lines_clean
-- Each cleaned catalog line is valid until the next line of the same movie arrives.
SELECT "offset", movieId, title, year, genres, ingest_ts AS valid_from,
  lead(ingest_ts) OVER (PARTITION BY movieId ORDER BY "offset") AS valid_to
FROM movie_lines_clean

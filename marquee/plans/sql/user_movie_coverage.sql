-- needs: rating_lines_strict, movie_lines_clean
-- Catalog movies rated by each user, and the catalog's genres that none of them has.
WITH catalog AS (
  SELECT movieId, list_filter(string_split(genres, '|'), lambda g: g <> '' AND g <> '-') AS genres
  FROM (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY "offset" DESC) AS rn FROM movie_lines_clean)
  WHERE rn = 1
), every AS (
  SELECT list(DISTINCT genre) AS genres FROM (SELECT unnest(genres) AS genre FROM catalog)
), seen AS (
  SELECT DISTINCT r.userId, c.movieId, c.genres FROM rating_lines_strict r LEFT JOIN catalog c ON c.movieId = r.movieId
), users AS (
  SELECT userId, count(movieId) AS moviesRated, coalesce(flatten(list(genres) FILTER (genres IS NOT NULL)), []) AS genres
  FROM seen GROUP BY userId
)
SELECT u.userId, u.moviesRated, u.moviesRated / CAST((SELECT count(*) FROM catalog) AS DOUBLE) AS coverage,
  list_sort(list_filter(coalesce(e.genres, []), lambda g: NOT list_contains(u.genres, g))) AS unratedGenres
FROM users u CROSS JOIN every e

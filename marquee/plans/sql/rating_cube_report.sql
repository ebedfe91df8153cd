-- needs: rating_lines_strict, movie_lines_clean, enrich_ratings
-- Grouping sets over ratings by genre, and over ratings themselves where genres are totalled.
WITH cells AS (
  SELECT "offset", userId, CAST(rating AS DOUBLE) AS rating,
    CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
      THEN CAST(year(TIMESTAMP '1970-01-01' + to_seconds("timestamp")) AS INTEGER) ELSE -1 END AS rated_year,
    CASE WHEN year = '' THEN -1 ELSE CAST(CAST(year AS INTEGER) // 10 * 10 AS INTEGER) END AS decade,
    list_distinct(list_filter(string_split(genres, '|'), lambda g: g <> '' AND g <> '-')) AS genres
  FROM enrich_ratings
), by_genre AS (
  SELECT *, unnest(CASE WHEN len(genres) > 0 THEN genres ELSE ['-'] END) AS genre FROM cells
)
SELECT rated_year, genre, decade, count(*) AS ratingCount, sum(rating) AS ratingTotal, count(DISTINCT userId) AS raters
FROM by_genre
GROUP BY GROUPING SETS ((rated_year, genre, decade), (rated_year, genre), (genre, decade), (genre))
UNION ALL
SELECT rated_year, NULL, decade, count(*), sum(rating), count(DISTINCT userId)
FROM cells GROUP BY GROUPING SETS ((rated_year, decade), (rated_year), (decade), ())

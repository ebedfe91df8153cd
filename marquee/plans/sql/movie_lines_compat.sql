-- Catalog lines read the way the original stream parser reads them.
WITH lines AS (
  SELECT "offset", regexp_replace(value, '\r$', '') AS line FROM movie_feed WHERE value IS NOT NULL
), kept AS (
  SELECT "offset", replace(line, '"', '') AS s FROM lines WHERE NOT starts_with(line, 'movie')
), stripped AS (
  SELECT "offset", s, regexp_replace(s, ',+$', '') AS t FROM kept
), fields AS (
  SELECT "offset", CASE WHEN t = '' AND s <> '' THEN []::VARCHAR[] ELSE string_split(t, ',') END AS f
  FROM stripped
), parts AS (
  SELECT "offset", len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS movieId,
    f[len(f)] AS g,
    CASE WHEN len(f) = 3 THEN f[2] ELSE ', ' || array_to_string(f[2:len(f) - 1], ', ') END AS title_text
  FROM fields
), marked AS (
  SELECT "offset", movieId, g, translate(title_text, '()', '@') AS tt
  FROM parts WHERE n >= 3 AND movieId IS NOT NULL
), pieces AS (
  SELECT "offset", movieId, g, tt, regexp_replace(tt, '@+$', '') AS u FROM marked
), split_title AS (
  SELECT "offset", movieId, g,
    CASE WHEN u = '' AND tt <> '' THEN []::VARCHAR[] ELSE string_split(u, '@') END AS pc
  FROM pieces
)
SELECT "offset", movieId, coalesce(pc[1], '') AS title, coalesce(pc[2], '') AS year,
  CASE WHEN contains(g, 'listed') THEN '-' ELSE g END AS genres
FROM split_title

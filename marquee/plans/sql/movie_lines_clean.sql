-- Catalog lines read as standard three-field CSV, year taken from the title's end.
WITH lines AS (
  SELECT "offset", ingest_ts, regexp_replace(value, '\r$', '') AS line FROM movie_feed WHERE value IS NOT NULL
), csv AS (
  SELECT "offset", ingest_ts, line,
    '(?s)^(?:"((?:[^"]|"")*)"|([^",]*)),(?:"((?:[^"]|"")*)"|([^",]*)),(?:"((?:[^"]|"")*)"|([^",]*))$' AS p
  FROM lines WHERE NOT starts_with(line, 'movie')
), fields AS (
  SELECT "offset", ingest_ts,
    replace(regexp_extract(line, p, 1), '""', '"') || regexp_extract(line, p, 2) AS f1,
    replace(regexp_extract(line, p, 3), '""', '"') || regexp_extract(line, p, 4) AS f2,
    replace(regexp_extract(line, p, 5), '""', '"') || regexp_extract(line, p, 6) AS f3
  FROM csv WHERE regexp_matches(line, p)
), typed AS (
  SELECT "offset", ingest_ts,
    CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS movieId,
    f2, f3, regexp_full_match(f2, '(?s)(.*)\(([0-9]{4})\)[ \t]*') AS has_year
  FROM fields
)
SELECT "offset", movieId,
  trim(CASE WHEN has_year THEN regexp_extract(f2, '(?s)^(.*)\(([0-9]{4})\)[ \t]*$', 1) ELSE f2 END) AS title,
  CASE WHEN has_year THEN regexp_extract(f2, '(?s)^(.*)\(([0-9]{4})\)[ \t]*$', 2) ELSE '' END AS year,
  CASE WHEN contains(f3, 'listed') THEN '-' ELSE f3 END AS genres,
  ingest_ts
FROM typed WHERE movieId IS NOT NULL

-- Words split the original way: lower-cased, split at runs of non-word ASCII
-- characters, only empty tokens at the end of a line dropped.
WITH lines AS (
  SELECT lower(value) AS v, regexp_replace(lower(value), '[^a-zA-Z0-9_]+$', '') AS t
  FROM text_feed WHERE value IS NOT NULL
), tokens AS (
  SELECT unnest(CASE WHEN t = '' AND v <> '' THEN []::VARCHAR[] ELSE regexp_split_to_array(t, '[^a-zA-Z0-9_]+') END) AS word
  FROM lines
)
SELECT word, count(*) AS count FROM tokens GROUP BY word

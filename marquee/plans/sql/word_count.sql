-- Words of every text line, lower-cased and split at runs of non-word ASCII characters.
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(value), '[^a-zA-Z0-9_]+')) AS word
      FROM text_feed WHERE value IS NOT NULL)
WHERE word <> ''
GROUP BY word

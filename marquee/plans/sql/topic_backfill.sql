-- Every catalog line with its file, trailing carriage return removed.
SELECT source_file, regexp_replace(value, '\r$', '') AS value FROM movie_feed

-- needs: summary_json_import
-- The last record per key, unless it is a tombstone.
SELECT key_id AS movieId, year, title, ratingCount, ratingTotal
FROM (SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY "offset" DESC) AS rn FROM summary_json_import)
WHERE rn = 1 AND NOT tombstone

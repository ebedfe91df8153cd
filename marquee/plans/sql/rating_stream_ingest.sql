-- needs: rating_lines_lenient
-- The keyed store after ingesting every leniently parsed record: key of arrival
-- milliseconds, user and movie; the highest offset per key is current.
WITH keyed AS (
  SELECT f."offset", concat('-', CAST(CAST(floor(epoch_us(r.ingest_ts) / 1000) AS BIGINT) AS VARCHAR), '-', f.uid, '-', f.mid) AS row_key,
    f.uid, f.mid, f.rt
  FROM rating_lines_lenient f JOIN rating_feed r ON r."offset" = f."offset"
)
SELECT row_key, uid, mid, rt
FROM (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY "offset" DESC) AS rn FROM keyed)
WHERE rn = 1

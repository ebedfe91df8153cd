-- needs: rating_lines_lenient, rating_stream_ingest
-- The existing store's current rows, replaced by newly ingested rows of the same key.
WITH existing AS (
  SELECT row_key, uid, mid, rt
  FROM (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY batch_id DESC, write_seq DESC) AS rn
        FROM rating_store)
  WHERE rn = 1
)
SELECT row_key, uid, mid, rt FROM rating_stream_ingest
UNION ALL
SELECT e.row_key, e.uid, e.mid, e.rt FROM existing e
WHERE NOT EXISTS (SELECT 1 FROM rating_stream_ingest n WHERE n.row_key = e.row_key)

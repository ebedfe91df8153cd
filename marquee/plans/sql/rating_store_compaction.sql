-- The latest write per row key of the rating store, all columns.
SELECT row_key, uid, mid, rt, batch_id, write_seq
FROM (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY batch_id DESC, write_seq DESC) AS rn
      FROM rating_store)
WHERE rn = 1

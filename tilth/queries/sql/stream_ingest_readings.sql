-- uses: enriched
-- Without reading_id: which row gets which of the ids is open.
SELECT msg_id, * EXCLUDE (msg_id, src_row, ingested_at), ingested_at
FROM enriched
WHERE msg_id IS NOT NULL

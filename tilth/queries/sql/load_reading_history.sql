-- uses: enriched
SELECT row_number() OVER in_file AS reading_id,
       * EXCLUDE (msg_id, src_row, ingested_at) REPLACE (
           TIMESTAMP '2025-03-25' + to_minutes(20 * ((row_number() OVER in_file - 1) % 504)) AS reading_ts
       )
FROM enriched
WHERE src_row IS NOT NULL
WINDOW in_file AS (ORDER BY src_row)

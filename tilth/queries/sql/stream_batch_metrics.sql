-- uses: enriched
SELECT batch_start, row_number() OVER so_far AS batch_no, batch_rows, anomalies,
       (sum(batch_rows) OVER so_far)::BIGINT AS total_rows, (sum(anomalies) OVER so_far)::BIGINT AS total_anomalies
FROM (
    SELECT time_bucket(INTERVAL 30 SECONDS, ingested_at) AS batch_start, count(*) AS batch_rows,
           count(*) FILTER (anomaly_flag = 1) AS anomalies
    FROM enriched
    WHERE msg_id IS NOT NULL
    GROUP BY ALL
)
WINDOW so_far AS (ORDER BY batch_start)

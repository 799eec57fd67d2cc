-- uses: readings
SELECT *, quantile_cont(gap_seconds::DOUBLE, 0.5) OVER (PARTITION BY sensor_id) AS usual_seconds
FROM (
    SELECT sensor_id, lag(gap_end) OVER (PARTITION BY sensor_id ORDER BY gap_end) AS gap_start, gap_end,
           date_diff('second', gap_start, gap_end) AS gap_seconds
    FROM (
        SELECT DISTINCT sensor_id, date_trunc('second', reading_ts) AS gap_end
        FROM readings
        WHERE sensor_id IS NOT NULL AND reading_ts IS NOT NULL
    )
)
QUALIFY gap_seconds > 3 * usual_seconds

-- uses: anomalies
FROM anomalies
ORDER BY list_position(['Critical', 'Warning', 'Normal'], severity), reading_ts DESC, reading_id DESC

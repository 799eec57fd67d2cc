-- uses: graded
SELECT anomaly_flag = 1 AS flagged, view_severity, dashboard_severity,
       count(*) AS readings, count(DISTINCT farm_id) AS farms
FROM graded
GROUP BY ALL

-- uses: readings
-- The readings with the severity that the anomaly log gives them and the one that the dashboard does.
SELECT *, if(soil_moisture_pct < 18 OR temperature_c > 30, 'Warning', 'Normal') AS unless_critical,
       if(soil_moisture_pct < 14 OR temperature_c > 32, 'Critical', unless_critical) AS view_severity,
       if(soil_moisture_pct < 12 OR temperature_c > 33, 'Critical', unless_critical) AS dashboard_severity
FROM readings

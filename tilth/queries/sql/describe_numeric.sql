-- uses: farm_rows
-- The added row of nulls counts for nothing, but gives an empty file its twelve results.
SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (FROM farm_rows UNION ALL BY NAME SELECT NULL AS src_row) UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    soil_moisture_pct, soil_ph, temperature_c, humidity_pct, rainfall_mm, sunlight_hours, pesticide_usage_ml,
    ndvi_index, yield_kg_per_hectare, total_days, latitude, longitude
))
GROUP BY ALL

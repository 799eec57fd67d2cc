-- uses: csv_cells
-- Of several unreadable cells, the first in the order of the cleaned file is named.
WITH typed(header, column_name, place) AS (
    SELECT unnest(headers), unnest(names), generate_subscripts(headers, 1)
    FROM (
        SELECT ['N', 'P', 'K', 'temperature', 'humidity', 'soil_moisture_%', 'soil_pH', 'ph', 'rainfall',
                'temperature_C', 'humidity_%', 'rainfall_mm', 'sunlight_hours', 'pesticide_usage_ml', 'NDVI_index',
                'yield_kg_per_hectare', 'sowing_date', 'harvest_date', 'total_days', 'latitude', 'longitude',
                'timestamp'] AS headers,
               ['n', 'p', 'k', 'temperature', 'humidity', 'soil_moisture_pct', 'soil_ph', 'soil_ph', 'rainfall',
                'temperature_c', 'humidity_pct', 'rainfall_mm', 'sunlight_hours', 'pesticide_usage_ml', 'ndvi_index',
                'yield_kg_per_hectare', 'sowing_date', 'harvest_date', 'total_days', 'latitude', 'longitude',
                'recorded_at'] AS names
    )
)
SELECT file_kind, line_id, file_id::VARCHAR AS file_id,
       if(bool_or(surplus), 'more cells than the header', 'unreadable ' || arg_min(column_name, place)) AS reason,
       line_text
FROM csv_cells
JOIN csv_lines USING (file_kind, file_id, line_id)
LEFT JOIN typed USING (header)
WHERE surplus OR NOT readable
GROUP BY ALL

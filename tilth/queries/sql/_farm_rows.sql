-- The distinct rows of the farm file, each at its first place, with NaN as null.
SELECT min(src_row) AS src_row, * EXCLUDE (src_row)
FROM (
    SELECT src_row, farm_id, sensor_id, region_name, crop_type, sowing_date, harvest_date, total_days,
           irrigation_type, fertilizer_type, recorded_at, crop_disease_status,
           nullif(COLUMNS('(_pct|_ph|_c|_mm|_hours|_ml|_index|_hectare|tude)$')::VARCHAR, 'nan')::DOUBLE
    FROM farm_survey
)
GROUP BY ALL

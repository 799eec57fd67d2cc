SELECT 'farm_survey' AS table_name, column_name, cell_value, count(*) AS occurrences
FROM farm_survey UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (
    crop_type, sensor_id, region_name, fertilizer_type, irrigation_type, crop_disease_status
))
GROUP BY ALL
UNION ALL
SELECT 'crop_samples', column_name, cell_value, count(*)
FROM crop_samples UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (crop_label, region_name))
GROUP BY ALL

WITH names AS (
    SELECT 'sensor_readings' AS table_name, crop_type AS raw_name FROM sensor_readings
    UNION ALL SELECT 'harvests', crop_type FROM harvests
    UNION ALL SELECT 'farm_survey', crop_type FROM farm_survey
    UNION ALL SELECT 'crop_samples', crop_label FROM crop_samples
),
titled AS (
    SELECT table_name, raw_name, count(*) AS occurrences, array_to_string(
               [upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(trim(raw_name, ' '), '\pL+|\PL+')], ''
           ) AS title
    FROM names
    WHERE raw_name IS NOT NULL
    GROUP BY table_name, raw_name
)
SELECT table_name, raw_name, if(title = 'Corn', 'Maize', title) AS standard_name, occurrences,
       bool_or(table_name = 'crop_samples') OVER (PARTITION BY standard_name) AS has_profile
FROM titled

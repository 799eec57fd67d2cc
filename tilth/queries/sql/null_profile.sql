WITH cells AS (
    SELECT 'farm_survey' AS table_name, * FROM (UNPIVOT (
        SELECT {'kind': typeof(first(COLUMNS(*))), 'total': count(*), 'present': count(COLUMNS(*)),
                'nans': count(nullif(suffix(COLUMNS(*)::VARCHAR, 'nan'), false))} FROM farm_survey
    ) ON COLUMNS(*))
    UNION ALL SELECT 'crop_samples', * FROM (UNPIVOT (
        SELECT {'kind': typeof(first(COLUMNS(*))), 'total': count(*), 'present': count(COLUMNS(*)),
                'nans': count(nullif(suffix(COLUMNS(*)::VARCHAR, 'nan'), false))} FROM crop_samples
    ) ON COLUMNS(*))
    UNION ALL SELECT 'sensor_feed', * FROM (UNPIVOT (
        SELECT {'kind': typeof(first(COLUMNS(*))), 'total': count(*), 'present': count(COLUMNS(*)),
                'nans': count(nullif(suffix(COLUMNS(*)::VARCHAR, 'nan'), false))} FROM sensor_feed
    ) ON COLUMNS(*))
)
SELECT table_name, name AS column_name,
       replace(lower(split_part(value.kind, ' ', 1)), 'varchar', 'string') AS data_type, value.total AS total_rows,
       value.total - value.present + if(value.kind = 'DOUBLE', value.nans, 0) AS null_rows
FROM cells

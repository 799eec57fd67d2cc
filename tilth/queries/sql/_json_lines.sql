-- The JSON lines that are not blank, each with its object and whether it is good.
SELECT line_id, load_id, doc, coalesce(json_type(doc) = 'OBJECT' AND list_bool_and(
           [coalesce(json_type(doc, f), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
            FOR f IN ['reading_id', 'region_id']]
        || [coalesce(json_type(doc, f), 'NULL') IN ('NULL', 'VARCHAR')
            FOR f IN ['farm_id', 'sensor_id', 'crop_type', 'region_name']]
        || [coalesce(json_type(doc, f), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
            FOR f IN ['soil_moisture_pct', 'soil_ph', 'temperature_c', 'humidity_pct', 'rainfall_mm',
                      'sunlight_hours', 'pesticide_usage_ml', 'ndvi_index']]
        || [(doc ->> f) IS NOT DISTINCT FROM try_strptime(doc ->> f, '%Y-%m-%d %H:%M:%S UTC')::VARCHAR || ' UTC'
            FOR f IN ['reading_ts', 'ingested_at']]
       ), false) AS good
FROM (SELECT *, try_cast(line_text AS JSON) AS doc FROM reading_lines WHERE regexp_matches(line_text, '\S'))

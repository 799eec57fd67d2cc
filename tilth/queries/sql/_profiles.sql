-- The conditions of each crop and region name.
SELECT row_number() OVER (ORDER BY capitalized, region_name) AS crop_id,
       array_to_string([upper(w[1]) || w[2:] FOR w IN regexp_extract_all(capitalized, '\pL+|\PL+')], '') AS crop_type,
       region_id, round_even(COLUMNS('_(avg|min|max)$') * 100, 0) / 100
FROM (
    SELECT upper(crop_label[1]) || lower(crop_label[2:]) AS capitalized, region_name,
           avg(n) AS n_avg, min(n) AS n_min, max(n) AS n_max,
           avg(p) AS p_avg, min(p) AS p_min, max(p) AS p_max,
           avg(k) AS k_avg, min(k) AS k_min, max(k) AS k_max,
           min(temperature) AS ideal_temp_min, max(temperature) AS ideal_temp_max,
           min(humidity) AS ideal_humidity_min, max(humidity) AS ideal_humidity_max,
           min(soil_ph) AS ideal_ph_min, max(soil_ph) AS ideal_ph_max,
           min(rainfall) AS ideal_rainfall_min, max(rainfall) AS ideal_rainfall_max
    FROM (
        SELECT crop_label, region_name,
               nullif(COLUMNS('^(n|p|k|temperature|humidity|soil_ph|rainfall)$')::VARCHAR, 'nan')::DOUBLE
        FROM crop_samples
        WHERE crop_label IS NOT NULL AND region_name IS NOT NULL
    )
    GROUP BY ALL
)
LEFT JOIN farm_regions USING (region_name)

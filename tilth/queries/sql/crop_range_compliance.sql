-- uses: readings profiles
SELECT farm_id, crop_type, count(*) AS readings, count(*) FILTER (by_temp) AS temp_outside,
       count(*) FILTER (by_humidity) AS humidity_outside, count(*) FILTER (by_ph) AS ph_outside,
       count(*) FILTER (by_temp OR by_humidity OR by_ph) AS any_outside
FROM (
    SELECT farm_id, crop_type, temperature_c NOT BETWEEN ideal_temp_min AND ideal_temp_max AS by_temp,
           humidity_pct NOT BETWEEN ideal_humidity_min AND ideal_humidity_max AS by_humidity,
           soil_ph NOT BETWEEN ideal_ph_min AND ideal_ph_max AS by_ph
    FROM readings
    JOIN profiles USING (crop_type, region_id)
    WHERE farm_id IS NOT NULL
)
GROUP BY ALL

-- uses: farm_rows
-- The farm file's rows whose dates are missing or valid.
SELECT src_row, farm_id, crop_type, region_id, region_name,
       try_cast(sowing_date AS DATE) AS sowing_date, try_cast(harvest_date AS DATE) AS harvest_date,
       total_days, yield_kg_per_hectare AS yield_kg_per_ha, ndvi_index
FROM farm_rows f
LEFT JOIN farm_regions USING (region_name)
WHERE f.sowing_date IS NOT DISTINCT FROM try_cast(f.sowing_date AS DATE)::VARCHAR
  AND f.harvest_date IS NOT DISTINCT FROM try_cast(f.harvest_date AS DATE)::VARCHAR

-- uses: yields
-- The harvests of listed regions, once per registry row of their farm.
SELECT yield_id, farm_id, yields.region_id, region_name, crop_type, sowing_date, harvest_date, total_days,
       yield_kg_per_ha, ndvi_index, irrigation_type, fertilizer_type
FROM yields
JOIN farm_regions USING (region_id)
JOIN farm_registry USING (farm_id)

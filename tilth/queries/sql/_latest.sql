-- uses: readings
-- Each farm's newest readings, once per registry row, in listed regions.
SELECT r.*, irrigation_type, fertilizer_type, g.region_name AS rg_region_name
FROM (FROM readings QUALIFY reading_ts = max(reading_ts) OVER (PARTITION BY farm_id)) r
JOIN farm_regions g USING (region_id)
JOIN farm_registry USING (farm_id)

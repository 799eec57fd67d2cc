-- uses: farm_rows
-- Each farm as its first row in the farm file describes it.
SELECT farm_id, region_id, f.latitude, f.longitude,
       coalesce(irrigation_type, 'Unknown') AS irrigation_type, fertilizer_type
FROM farm_rows f
LEFT JOIN farm_regions USING (region_name)
WHERE farm_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY farm_id ORDER BY src_row) = 1

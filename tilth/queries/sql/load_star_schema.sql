-- uses: new_farms profiles new_harvests
SELECT 'dim_regions' AS table_name, count(*) AS total_rows, count(*) - count(region_id) AS rows_without_region
FROM farm_regions
UNION ALL SELECT 'dim_farms', count(*), count(*) - count(region_id) FROM new_farms
UNION ALL SELECT 'dim_crops', count(*), count(*) - count(region_id) FROM profiles
UNION ALL SELECT 'fact_yield', count(*), count(*) - count(region_id) FROM new_harvests

WITH sampled AS (SELECT DISTINCT lower(crop_label) AS crop, region_name FROM crop_samples WHERE crop IS NOT NULL),
checks(check_name, observed, wants_rows) AS (
    SELECT 'region_rows', count(*), true FROM farm_regions
    UNION ALL SELECT 'farm_rows', count(*), true FROM farm_registry
    UNION ALL SELECT 'reading_rows', count(*), true FROM sensor_readings
    UNION ALL SELECT 'yield_rows', count(*), true FROM harvests
    UNION ALL SELECT 'crop_profiles', count(region_name), true FROM sampled
    UNION ALL SELECT 'orphan_readings', count(*), false FROM sensor_readings ANTI JOIN farm_registry USING (farm_id)
    UNION ALL SELECT 'regions_without_farms', count(*), false
              FROM farm_regions ANTI JOIN farm_registry USING (region_id)
    UNION ALL SELECT 'missing_crop_profiles',
                     count(DISTINCT crop) * (SELECT count(*) FROM farm_regions) - count(region_id), false
              FROM sampled LEFT JOIN farm_regions USING (region_name)
)
SELECT check_name, observed, (observed > 0) = wants_rows AS passed FROM checks

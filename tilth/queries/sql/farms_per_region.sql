SELECT region_name, count(*) AS farms FROM farm_registry JOIN farm_regions USING (region_id) GROUP BY ALL ORDER BY ALL

-- uses: registered_yields
SELECT crop_type, region_name, count(*) AS harvest_rows, avg(yield_kg_per_ha) AS avg_yield
FROM registered_yields
GROUP BY ALL

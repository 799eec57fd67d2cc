-- uses: yields
SELECT region_name, count(*) AS harvest_rows, avg(yield_kg_per_ha) AS avg_yield,
       rank() OVER (ORDER BY round(avg(yield_kg_per_ha), 6) DESC) AS yield_rank
FROM yields
JOIN farm_regions USING (region_id)
WHERE yield_kg_per_ha IS NOT NULL
GROUP BY region_name

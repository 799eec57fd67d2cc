-- uses: yields
SELECT crop_type, count(*) AS harvest_rows, avg(yield_kg_per_ha) AS avg_yield,
       rank() OVER (ORDER BY round(avg(yield_kg_per_ha), 6) DESC) AS yield_rank
FROM yields
WHERE crop_type IS NOT NULL AND yield_kg_per_ha IS NOT NULL
GROUP BY crop_type

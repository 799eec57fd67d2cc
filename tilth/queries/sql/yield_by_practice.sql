-- uses: registered_yields
SELECT crop_type, irrigation_type, fertilizer_type, count(*) AS harvest_rows, avg(yield_kg_per_ha) AS avg_yield,
       median(yield_kg_per_ha) AS median_yield, avg(yield_kg_per_ha) / nullif(max(crop_mean), 0) AS ratio_to_crop
FROM (
    SELECT *, avg(yield_kg_per_ha) OVER (PARTITION BY crop_type) AS crop_mean
    FROM registered_yields
    WHERE yield_kg_per_ha IS NOT NULL
)
GROUP BY ALL

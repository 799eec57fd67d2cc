-- uses: yields
WITH years AS (
    SELECT farm_id, crop_type, year(harvest_date) AS harvest_year, avg(yield_kg_per_ha) AS avg_yield
    FROM yields
    WHERE farm_id IS NOT NULL AND crop_type IS NOT NULL AND harvest_date IS NOT NULL AND yield_kg_per_ha IS NOT NULL
    GROUP BY ALL
)
SELECT y.*, earlier.harvest_year AS previous_year, earlier.avg_yield AS previous_yield,
       y.avg_yield / nullif(earlier.avg_yield, 0) AS yield_ratio
FROM years y
ASOF LEFT JOIN years earlier
    ON earlier.farm_id = y.farm_id AND earlier.crop_type = y.crop_type AND earlier.harvest_year < y.harvest_year

-- The stored harvests with NaN as null.
SELECT * REPLACE (
    nullif(yield_kg_per_ha::VARCHAR, 'nan')::DOUBLE AS yield_kg_per_ha,
    nullif(ndvi_index::VARCHAR, 'nan')::DOUBLE AS ndvi_index
)
FROM harvests

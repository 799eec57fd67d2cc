-- uses: farm_lines
SELECT * REPLACE (
    coalesce(irrigation_type, 'Unknown') AS irrigation_type,
    coalesce(crop_disease_status, 'None') AS crop_disease_status
)
FROM farm_lines

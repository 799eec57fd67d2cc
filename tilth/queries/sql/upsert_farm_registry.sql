-- uses: new_farms
WITH earlier AS (
    SELECT farm_id, struct_pack(region_id, latitude, longitude, irrigation_type, fertilizer_type) AS was
    FROM (
        SELECT * REPLACE (nullif(latitude::VARCHAR, 'nan')::DOUBLE AS latitude,
                          nullif(longitude::VARCHAR, 'nan')::DOUBLE AS longitude)
        FROM farm_registry
    )
    QUALIFY row_number() OVER (
        PARTITION BY farm_id
        ORDER BY created_at DESC NULLS LAST, region_id, latitude, longitude, irrigation_type, fertilizer_type
    ) = 1
),
incoming AS (
    SELECT farm_id, struct_pack(region_id, latitude, longitude, irrigation_type, fertilizer_type) AS sent
    FROM new_farms
)
SELECT farm_id, unnest(coalesce(sent, was)),
       CASE WHEN was IS NULL THEN 'inserted'
            WHEN sent IS NULL THEN 'kept'
            WHEN was IS NOT DISTINCT FROM sent THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM earlier
FULL JOIN incoming USING (farm_id)

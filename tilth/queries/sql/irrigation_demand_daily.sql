-- uses: readings slots
SELECT *, coalesce(min_moisture < 18 AND coalesce(forecast_rain_mm, 0) = 0, false) AS needs_water
FROM (
    SELECT farm_id, region_id, reading_date, avg(et0_computed) AS avg_et0, min(soil_moisture_pct) AS min_moisture
    FROM readings
    SEMI JOIN farm_regions USING (region_id)
    WHERE farm_id IS NOT NULL AND reading_ts IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT region_id, fetch_ts::DATE AS reading_date, sum(rainfall_mm) AS forecast_rain_mm
    FROM (
        FROM slots
        QUALIFY row_number() OVER (
            PARTITION BY region_id, fetch_ts ORDER BY ingested_at DESC, rainfall_mm DESC NULLS LAST
        ) = 1
    )
    GROUP BY ALL
) USING (region_id, reading_date)

-- uses: messages
WITH RECURSIVE passes(region_name, metric, rounds, total, kept) AS (
    SELECT region_name, metric, 0::BIGINT, count(*), list(x)
    FROM (FROM messages SEMI JOIN farm_regions USING (region_name))
         UNPIVOT (x FOR metric IN (soil_moisture_pct, temperature_c, humidity_pct))
    WHERE isfinite(x)
    GROUP BY region_name, metric
    UNION ALL
    SELECT region_name, metric, rounds + 1, total, inside
    FROM (
        SELECT *, [x FOR x IN kept IF x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9] AS inside
        FROM (
            SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
                   list_aggregate(kept, 'quantile_cont', 0.75) AS q3
            FROM passes
        )
    )
    WHERE len(inside) < len(kept)
)
SELECT region_name, metric, rounds, len(kept) AS kept_values, total - len(kept) AS removed_values,
       q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM (
    SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1, list_aggregate(kept, 'quantile_cont', 0.75) AS q3
    FROM passes
    QUALIFY rounds = max(rounds) OVER (PARTITION BY region_name, metric)
)

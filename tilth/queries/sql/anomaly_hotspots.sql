-- uses: readings
WITH RECURSIVE stressed AS (
    SELECT farm_id, floor(latitude * 100) AS y, floor(longitude * 100) AS x
    FROM farm_registry
    WHERE isfinite(latitude) AND isfinite(longitude)
      AND farm_id IN (SELECT farm_id FROM readings GROUP BY ALL HAVING sum(anomaly_flag) * 20 >= count(*))
    QUALIFY row_number() OVER (PARTITION BY farm_id ORDER BY latitude, longitude) = 1
),
links AS (
    SELECT a.farm_id AS one, b.farm_id AS other
    FROM stressed a
    JOIN stressed b ON b.y BETWEEN a.y - 1 AND a.y + 1 AND b.x BETWEEN a.x - 1 AND a.x + 1
),
reachable(farm_id, other) AS (
    SELECT farm_id, farm_id FROM stressed
    UNION
    SELECT farm_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT farm_id, min(other) AS hotspot_id, count(*) AS hotspot_farms FROM reachable GROUP BY ALL

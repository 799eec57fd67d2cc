SELECT yield_id, farm_id, sowing_date, harvest_date, total_days, harvest_date - sowing_date AS dated_days,
       CASE WHEN sowing_date IS NULL OR harvest_date IS NULL THEN 'date missing'
            WHEN harvest_date < sowing_date THEN 'dates reversed'
            WHEN total_days IS NULL THEN 'length missing'
            ELSE 'length differs' END AS problem
FROM harvests
WHERE NOT coalesce(dated_days = total_days, false)

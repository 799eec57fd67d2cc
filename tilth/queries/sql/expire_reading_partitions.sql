-- uses: readings
SELECT reading_date, coalesce(reading_date < DATE '2025-05-01', false) AS expired, count(*) AS rows_before,
       if(expired, 0, rows_before) AS rows_after
FROM readings
GROUP BY reading_date

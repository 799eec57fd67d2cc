-- uses: new_harvests
SELECT (SELECT coalesce(max(yield_id), 0) FROM harvests) + row_number() OVER (ORDER BY src_row) AS yield_id,
       * EXCLUDE (src_row), coalesce(harvest_date - sowing_date = total_days, false)::BIGINT AS days_check
FROM new_harvests

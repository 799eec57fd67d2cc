-- One row per data line and header name of the raw CSV files. Absent and missing cells are null.
WITH split AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY file_kind, file_id) AS is_header,
           [if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM csv_lines
    WHERE line_text <> ''
)
SELECT file_kind, file_id, line_id, surplus, header,
       if(cell IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>', '#NA',
                   '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, cell) AS given,
       given IS NULL OR coalesce(CASE
           WHEN header IN ('sowing_date', 'harvest_date') THEN try_cast(given AS DATE)::VARCHAR = given
           WHEN header = 'timestamp' THEN strftime(try_cast(given AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = given
           WHEN header = 'total_days' THEN try_cast(given AS DOUBLE) % 1 = 0
           WHEN header IN ('soil_moisture_%', 'soil_pH', 'temperature_C', 'humidity_%', 'rainfall_mm',
                           'sunlight_hours', 'pesticide_usage_ml', 'NDVI_index', 'yield_kg_per_hectare', 'latitude',
                           'longitude', 'N', 'P', 'K', 'temperature', 'humidity', 'ph', 'rainfall')
               THEN isfinite(try_cast(given AS DOUBLE))
           ELSE true
       END, false) AS readable
FROM (
    SELECT file_kind, file_id, line.line_id, len(line.cells) > len(head.cells) AS surplus,
           unnest(head.cells) AS header, unnest(line.cells) AS cell
    FROM split line
    JOIN split head USING (file_kind, file_id)
    WHERE head.is_header AND NOT line.is_header
)

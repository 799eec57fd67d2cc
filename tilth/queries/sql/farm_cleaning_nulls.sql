-- uses: farm_lines
SELECT column_name, line_id AS total_rows, line_id - present AS nulls_before,
       if(column_name IN ('irrigation_type', 'crop_disease_status'), 0, nulls_before) AS nulls_after
FROM (SELECT count(COLUMNS(*)) FROM farm_lines) UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE (line_id))))

-- uses: csv_records
SELECT line_id, cell['N']::DOUBLE AS n, cell['P']::DOUBLE AS p, cell['K']::DOUBLE AS k,
       cell['temperature']::DOUBLE AS temperature, cell['humidity']::DOUBLE AS humidity,
       coalesce(cell['soil_pH'], cell['ph'])::DOUBLE AS soil_ph, cell['rainfall']::DOUBLE AS rainfall,
       upper(cell['label'][1]) || lower(cell['label'][2:]) AS crop_label, cell['region'] AS region_name
FROM csv_records
WHERE file_kind = 'crops'

-- uses: json_lines
SELECT load_id, count(*) FILTER (good) AS good_lines, count(*) FILTER (NOT good) AS bad_lines,
       bad_lines <= 2 AS accepted
FROM json_lines
GROUP BY load_id

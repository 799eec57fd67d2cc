-- uses: csv_cells
-- The readable lines, each as a map from header name to cell.
SELECT file_kind, line_id, map_from_entries(list((header, given))) AS cell
FROM csv_cells
WHERE NOT surplus
GROUP BY ALL
HAVING bool_and(readable)

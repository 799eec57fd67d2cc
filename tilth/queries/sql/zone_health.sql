-- uses: zones
SELECT region_name, avg_yield, avg_ndvi, avg_moisture FROM zones

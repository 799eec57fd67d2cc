"""External source formats: CSV files, JSON Lines and weather API responses."""

-- The sensor messages with NaN as null and times as UTC wall clock.
SELECT msg_id, farm_id, sensor_id, crop_type, region_name,
       make_timestamp(epoch_us(COLUMNS(['reading_ts', 'received_at']))),
       nullif(COLUMNS('_(pct|ph|c|mm|hours|ml|index)$')::VARCHAR, 'nan')::DOUBLE
FROM sensor_feed

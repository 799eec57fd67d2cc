SELECT reply_id, region_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       if(json_type(doc, '$.message') = 'VARCHAR', doc ->> '$.message', 'unknown') AS message
FROM (SELECT *, try_cast(forecast_json AS JSON) AS doc FROM weather_replies)
WHERE json_type(doc, '$.list') IS DISTINCT FROM 'ARRAY'

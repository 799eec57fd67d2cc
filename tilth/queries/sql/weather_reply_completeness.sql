SELECT region_id, make_timestamp(epoch_us(fetched_at))::DATE AS fetched_on, count(*) AS replies,
       count(*) - count(received) AS rejected_replies, count(*) FILTER (received < 40) AS short_replies,
       coalesce(sum(received), 0)::BIGINT AS slots, 40 * count(*) AS expected_slots
FROM (
    SELECT *, if(json_type(doc, '$.list') = 'ARRAY', json_array_length(doc, '$.list'), NULL) AS received
    FROM (SELECT *, try_cast(forecast_json AS JSON) AS doc FROM weather_replies)
)
GROUP BY ALL

WITH times AS (
    SELECT DISTINCT request_id, epoch_us(coalesce(sent_at, received_at)) AS sent, epoch_us(received_at) AS received
    FROM api_requests
)
SELECT date_trunc('hour', make_timestamp(sent)) AS hour_start, count(*) AS requests,
       count(*) FILTER (error_code IS NULL) AS accepted, count(*) FILTER (error_code = 'body') AS bad_body,
       count(*) FILTER (error_code = 'missing') AS missing_field, count(*) FILTER (error_code = 'format') AS bad_format,
       count(*) FILTER (error_code = 'range') AS out_of_range,
       count(*) FILTER (error_code = 'pressure_order') AS bad_pressure_order,
       count(*) FILTER (received - sent > 3600000000) AS late
FROM times JOIN {validate_api_requests} USING (request_id)
GROUP BY hour_start

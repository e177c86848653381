WITH outcomes AS (
    SELECT *, count(*) OVER (PARTITION BY clinic_id) AS clinic_requests
    FROM {validate_api_requests} JOIN (SELECT DISTINCT request_id, clinic_id FROM api_requests) USING (request_id)
)
SELECT clinic_id, error_code, error_field, count(*) AS rejected, clinic_requests,
       100 * rejected / clinic_requests AS percent
FROM outcomes
WHERE NOT accepted
GROUP BY clinic_id, error_code, error_field, clinic_requests

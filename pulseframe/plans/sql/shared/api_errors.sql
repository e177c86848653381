-- The service's verdict on the submissions in `fields`.
WITH verdicts AS (
    SELECT *, CASE WHEN NOT is_object THEN 'body'
                   WHEN coalesce(text, '') = '' THEN 'missing'
                   WHEN number IS NULL THEN 'format'
                   WHEN number NOT BETWEEN api[1] AND api[2] OR is_code AND number <> floor(number) THEN 'range'
                   WHEN field = 'ap_lo' AND systolic <= number THEN 'pressure_order' END AS code,
           IF(code = 'missing', 1, 2) AS pass
    FROM fields
)
FROM {first_failures}

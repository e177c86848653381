-- One row per distinct request and input.
WITH objects AS (
    SELECT DISTINCT request_id AS id,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS object
    FROM api_requests
), entries AS (
    SELECT objects.id, entry.key AS field, arg_max_null(entry.value ->> '$', entry.id) AS text
    FROM objects, json_each(object) AS entry
    GROUP BY ALL
), texts AS (
    SELECT id, object IS NOT NULL AS is_object, field, text
    FROM (SELECT *, unnest((SELECT list(field) FROM {input_rules})) AS field FROM objects)
    LEFT JOIN entries USING (id, field)
)
FROM {numbers}

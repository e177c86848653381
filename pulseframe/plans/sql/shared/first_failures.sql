-- Each submission's first error among the `verdicts` on its fields, by pass and then by place.
SELECT id, first(code ORDER BY pass, place) FILTER (code IS NOT NULL) AS error_code,
       first(field ORDER BY pass, place) FILTER (code <> 'body') AS error_field
FROM verdicts
GROUP BY id

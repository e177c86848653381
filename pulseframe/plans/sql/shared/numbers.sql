-- The rows of `texts` with the rules of their field, the number that they hold and their submission's ap_hi.
SELECT *, max(number) FILTER (field = 'ap_hi') OVER (PARTITION BY id) AS systolic
FROM (
    SELECT *, CASE WHEN regexp_full_match(text, '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*')
                   THEN try_cast(text AS DOUBLE) END AS number
    FROM texts JOIN {input_rules} USING (field)
)

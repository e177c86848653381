WITH sized AS (SELECT *, count(*) OVER (PARTITION BY clinic_id) AS clinic_rows FROM {broken_rules})
SELECT clinic_id, rule_name, count(*) AS violations, clinic_rows, 100 * violations / clinic_rows AS percent
FROM (SELECT clinic_id, clinic_rows, unnest(broken_rules) AS rule_name FROM sized)
GROUP BY clinic_id, rule_name, clinic_rows

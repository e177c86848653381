WITH counts AS (
    SELECT rule_name, count(id) AS violations
    FROM {rule_names} LEFT JOIN (SELECT id, unnest(broken_rules) AS rule_name FROM {broken_rules}) USING (rule_name)
    GROUP BY ROLLUP (rule_name)
)
SELECT coalesce(rule_name, 'total') AS rule_name, violations,
       100 * violations / nullif((SELECT count(*) FROM patients), 0) AS percent
FROM counts

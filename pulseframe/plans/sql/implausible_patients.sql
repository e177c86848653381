SELECT id, clinic_id, broken_rules, list_filter([
    IF(age IS NULL, 'age', NULL), IF(height IS NULL, 'height', NULL),
    IF(weight IS NULL OR isnan(weight), 'weight', NULL),
    IF(ap_hi IS NULL, 'ap_hi', NULL), IF(ap_lo IS NULL, 'ap_lo', NULL)
], lambda name: name IS NOT NULL) AS missing_fields, count(*) AS copies
FROM {broken_rules}
WHERE len(broken_rules) + len(missing_fields) > 0
GROUP BY ALL

WITH shares(dimension, good, total) AS (
    SELECT 'completeness', 13 * count(*) - (SELECT sum(missing_count) FROM {missing_value_counts} WHERE stage = 'raw'),
           13 * count(*)
    FROM patients
    UNION ALL SELECT 'validity', count(*), (SELECT count(*) FROM patients) FROM {plausible_rows}
    UNION ALL SELECT 'consistency', count(DISTINCT id), count(*) FROM {plausible_rows}
    UNION ALL SELECT 'accuracy', count(*) FILTER (value = clipped), count(*) FROM {measure_values}
), scores AS (
    SELECT dimension, good::BIGINT AS good, total, 100 * good / nullif(total, 0) AS score FROM shares
)
SELECT *, CASE WHEN score >= 95 THEN 'excellent' WHEN score >= 80 THEN 'good'
               WHEN score < 80 THEN 'needs_improvement' END AS grade
FROM (FROM scores UNION ALL SELECT 'overall', NULL, NULL, IF(count(score) = 4, avg(score), NULL) FROM scores)

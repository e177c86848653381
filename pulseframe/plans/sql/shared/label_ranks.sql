-- The category labels of `engineered` by frequency.
SELECT category, label, count(*) AS row_count,
       (row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, label) - 1)::INT AS label_index,
       (count(*) OVER (PARTITION BY category))::INT AS label_count
FROM (
    SELECT unnest(['bp_category', 'age_group', 'bmi_category']) AS category,
           unnest([bp_category, age_group, bmi_category]) AS label
    FROM engineered
)
GROUP BY category, label

-- Each feature's mean and standard deviation over `assembled`, as two lists.
SELECT list(mean ORDER BY place) AS means, list(std ORDER BY place) AS stds
FROM (
    SELECT place, avg(value) AS mean, IF(min(value) < max(value), stddev_samp(value), 0) AS std
    FROM (SELECT unnest(features) AS value, generate_subscripts(features, 1) AS place FROM assembled)
    GROUP BY place
)

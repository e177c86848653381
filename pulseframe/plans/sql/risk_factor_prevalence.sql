WITH people AS (
    SELECT *, weight / pow(height / 100, 2) AS bmi FROM {clean_rows} WHERE cardio IN (0, 1)
), told AS (
    SELECT cardio, unnest(IF(len(reasons) = 0, ['none'], reasons)) AS reason FROM {reasons}
)
SELECT replace(split_part(reason, ' (', 1), ' ', '_') AS factor, count(*) AS row_count,
       100 * count(*) / (SELECT count(*) FROM people) AS percent, sum(cardio)::BIGINT AS positives,
       avg(cardio) AS disease_rate
FROM told
GROUP BY factor

WITH observed AS {staged_values},
     changes AS (SELECT part, count(*) FILTER (changed) AS clipped FROM observed GROUP BY part)
SELECT part.measure, part.stage, min_value, q1, median, q3, max_value, whisker_low, whisker_high,
       fliers_low + fliers_high AS fliers, clipped
FROM {boxes} JOIN changes USING (part)

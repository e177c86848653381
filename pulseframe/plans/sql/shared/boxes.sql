-- Box statistics of `observed`.
SELECT described.*,
       least(min(value) FILTER (value >= lower_fence), min(q1)) AS whisker_low,
       greatest(max(value) FILTER (value <= upper_fence), min(q3)) AS whisker_high,
       count(*) FILTER (value < lower_fence) AS fliers_low,
       count(*) FILTER (value > upper_fence) AS fliers_high
FROM observed JOIN {described} AS described USING (part)
GROUP BY ALL

-- Histograms of `observed`, with the extremes and the bin count `k` that `layout` gives each part.
WITH spans AS (
    SELECT *, IF(min_value = max_value, 0.5, 0) AS margin, min_value - margin AS low, max_value + margin AS high
    FROM layout
), filled AS (
    SELECT part, least(floor((value - low) * k / (high - low)), k - 1)::INT AS bin_no, count(*) AS values_in_bin
    FROM observed JOIN spans USING (part)
    GROUP BY ALL
)
SELECT *, low + bin_no * (high - low) / k AS bin_low, low + (bin_no + 1) * (high - low) / k AS bin_high,
       coalesce(values_in_bin, 0) AS row_count
FROM (SELECT *, unnest(range(k))::INT AS bin_no FROM spans) LEFT JOIN filled USING (part, bin_no)

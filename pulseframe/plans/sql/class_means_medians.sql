SELECT cardio, count(*) AS row_count,
       avg(age_years) AS mean_age_years, median(age_years) AS median_age_years,
       avg(height) AS mean_height, median(height) AS median_height,
       avg(weight) AS mean_weight, median(weight) AS median_weight,
       avg(ap_hi) AS mean_ap_hi, median(ap_hi) AS median_ap_hi,
       avg(ap_lo) AS mean_ap_lo, median(ap_lo) AS median_ap_lo
FROM {clean_rows}
WHERE cardio IN (0, 1)
GROUP BY cardio

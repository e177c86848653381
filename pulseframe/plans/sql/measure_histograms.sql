WITH observed AS (SELECT measure AS part, value FROM {measure_values}),
     layout AS (SELECT *, automatic_bins AS k FROM {described})
SELECT part AS measure, bin_no, bin_low, bin_high, row_count, mean, median FROM {binned}

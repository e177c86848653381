WITH observed AS {staged_values}, layout AS (SELECT *, automatic_bins AS k FROM {described})
SELECT part.measure, part.stage, bin_no, bin_low, bin_high, row_count FROM {binned}

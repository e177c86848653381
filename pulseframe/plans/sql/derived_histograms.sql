WITH observed AS (
    SELECT unnest(['bmi', 'pulse_pressure']) AS part, unnest([bmi, pulse_pressure]) AS value FROM {engineered_rows}
), layout AS (SELECT *, automatic_bins AS k FROM {described})
SELECT part AS feature, bin_no, bin_low, bin_high, row_count FROM {binned}

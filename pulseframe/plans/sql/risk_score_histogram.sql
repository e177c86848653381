WITH observed AS (
    SELECT cardio AS part, risk_score::DOUBLE AS value
    FROM {engineered_rows}
    WHERE cardio IN (0, 1) AND risk_score IS NOT NULL
), layout AS (SELECT *, 11 AS k FROM {described})
SELECT part AS cardio, bin_no, bin_low, bin_high, row_count FROM {binned}

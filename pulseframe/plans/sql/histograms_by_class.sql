WITH observed AS (SELECT struct_pack(measure, cardio) AS part, value FROM {measure_values} WHERE cardio IN (0, 1)),
     layout AS (SELECT *, 30 AS k FROM {described})
SELECT part.measure, part.cardio, bin_no, bin_low, bin_high, row_count FROM {binned}

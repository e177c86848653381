WITH observed AS {cohort_values}
SELECT part.measure, part.cohort, n, q1, median, q3, whisker_low, whisker_high, fliers_low, fliers_high FROM {boxes}

-- One row per submission in `fields`, with a column per input.
FROM (SELECT id, field, number FROM fields) PIVOT (
    max(number) FOR field IN ('age_years', 'gender', 'height', 'weight', 'ap_hi', 'ap_lo',
                              'cholesterol', 'gluc', 'smoke', 'alco', 'active')
    GROUP BY id
)

WITH inputs AS {scorable_rows}
SELECT clinic_id, (row_number() OVER (PARTITION BY clinic_id ORDER BY has_disease DESC, id))::INT AS place,
       id, has_disease, risk_level
FROM {scored}
QUALIFY place <= 10

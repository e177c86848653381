WITH people AS (SELECT *, weight / pow(height / 100, 2) AS bmi FROM {clean_rows})
SELECT id, reasons, len(reasons)::INT AS reason_count FROM {reasons}

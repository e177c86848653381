SELECT min(id) AS id, * EXCLUDE (id, clinic_id, age_years), count(DISTINCT id) AS id_count
FROM {clean_rows}
GROUP BY ALL

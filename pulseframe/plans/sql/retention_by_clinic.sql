SELECT clinic_id, count(*) AS raw_rows, count(*) FILTER (NOT kept) AS implausible_rows,
       count(*) FILTER (kept) - count(DISTINCT id) FILTER (kept) AS repeated_rows,
       count(DISTINCT id) FILTER (kept) AS kept_rows, 100 * kept_rows / raw_rows AS kept_percent
FROM (SELECT *, id IN (SELECT id FROM {plausible_rows}) AS kept FROM patients)
GROUP BY clinic_id

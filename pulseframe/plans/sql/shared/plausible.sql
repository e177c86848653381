-- The plausible rows of `records`.
SELECT *, age / 365 AS age_years
FROM records
WHERE age / 365 BETWEEN 30 AND 70 AND height BETWEEN 140 AND 200 AND weight BETWEEN 40 AND 150
  AND ap_hi BETWEEN 80 AND 200 AND ap_lo BETWEEN 60 AND 140 AND ap_hi > ap_lo

WITH inputs AS {scorable_rows}, scores AS (FROM {scored_by_all} WHERE recency <= 2)
SELECT old.risk_level AS old_level, new.risk_level AS new_level, count(*) AS row_count,
       count(*) FILTER (old.prediction <> new.prediction) AS class_changes,
       avg(old.has_disease) AS mean_old, avg(new.has_disease) AS mean_new
FROM scores AS old JOIN scores AS new USING (id)
WHERE old.recency = 2 AND new.recency = 1
GROUP BY ALL

SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INT AS place,
       value AS column_value, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS percent
FROM {raw_values}
WHERE NOT isnan(value)
GROUP BY column_name, value
QUALIFY place <= 5

-- The three history months (13, 12 and 11 months back) of every UTC date in the data.
SELECT day, k, CAST(date_trunc('month', day) - to_months(k) AS DATE) AS reference_month
FROM (SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS day FROM grid_values),
     (SELECT unnest([13, 12, 11]) AS k)

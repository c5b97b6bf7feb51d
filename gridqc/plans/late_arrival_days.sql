-- Days whose rows kept arriving after the day closed (its end plus 24 hours).
SELECT model, day, count(*) AS n_rows,
       count(*) FILTER (WHERE timezone('UTC', ingested_at) > CAST(day AS TIMESTAMP) + INTERVAL 2 DAY)
           AS n_late,
       max(ingested_at) AS last_ingested
FROM (SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM grid_values)
GROUP BY model, day
HAVING n_late > 0

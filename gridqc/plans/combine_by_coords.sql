-- Cells with two or more rows, their copy counts and whether the non-missing copies agree.
SELECT model, collection, variable, time, level, lat, lon,
       count(*) AS n_rows, count(DISTINCT path) AS n_paths,
       count(DISTINCT value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS n_values,
       min(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS max_value,
       count(DISTINCT value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) > 1 AS conflict
FROM grid_values
GROUP BY model, collection, variable, time, level, lat, lon
HAVING count(*) >= 2

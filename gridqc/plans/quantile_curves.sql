-- Each usable stored curve's (probability, value) points with its extremes.
WITH b AS (
    SELECT DISTINCT model, year, month, id_string, quantiles, quantile_list FROM baselines
    WHERE quantiles IS NOT NULL AND quantile_list IS NOT NULL
)
SELECT model, year, month, id_string,
       CAST(generate_subscripts(quantile_list, 1) - 1 AS INTEGER) AS position,
       unnest(quantile_list) AS p, unnest(quantiles) AS value,
       list_min(quantiles) AS curve_min, list_max(quantiles) AS curve_max
FROM b

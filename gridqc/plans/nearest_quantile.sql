-- Stored values at the fence probabilities, by nearest stored probability (first on ties).
WITH ub AS (
    SELECT DISTINCT model, year, month, id_string, quantiles, quantile_list FROM baselines
    WHERE quantiles IS NOT NULL AND quantile_list IS NOT NULL
), pts AS (
    SELECT model, year, month, id_string, unnest(quantile_list) AS p, unnest(quantiles) AS v,
           generate_subscripts(quantile_list, 1) AS i
    FROM ub
)
SELECT model, year, month, id_string, q, v AS value
FROM pts, (SELECT unnest([1e-7, 1e-4, 0.5, 0.9999, 0.9999999]) AS q)
QUALIFY row_number() OVER (PARTITION BY model, year, month, id_string, q
                           ORDER BY coalesce(abs(p - q), 'inf'::DOUBLE), i) = 1

-- Exact quantiles on the 29-point grid per slice and UTC month, linear at rank (n-1)p.
WITH kept AS (
    SELECT g.* FROM grid_values g JOIN model_catalog c ON g.model = c.model
    WHERE list_contains(c.collections, g.collection) AND NOT list_contains(c.excluded, g.variable)
), cells AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (
        PARTITION BY model, collection, variable, time, level, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN value IS NULL OR isnan(value) THEN 1 ELSE 0 END,
                 CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE value END DESC) = 1
), f AS (
    SELECT x.model, CAST(date_trunc('month', timezone('UTC', x.time)) AS DATE) AS month,
           x.collection, x.variable, x.level, s.stratum, x.value
    FROM cells x JOIN lat_strata s ON x.lat BETWEEN s.lat_min AND s.lat_max
    WHERE isfinite(x.value)
), grid AS (
    SELECT [1e-7, 1e-6, 1e-5, 1e-4, 1e-3, 1e-2, 0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40, 0.45,
            0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.99, 0.999, 0.9999, 0.99999,
            0.999999, 0.9999999] AS ps
), q AS (
    SELECT model, month, collection, variable, level, stratum, count(*) AS n,
           quantile_cont(value, [1e-7, 1e-6, 1e-5, 1e-4, 1e-3, 1e-2, 0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40, 0.45,
               0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.99, 0.999, 0.9999, 0.99999,
               0.999999, 0.9999999]) AS vals
    FROM f GROUP BY ALL
)
SELECT model, month, collection, variable, level, stratum, unnest((SELECT ps FROM grid)) AS p, n,
       unnest(vals) AS value
FROM q

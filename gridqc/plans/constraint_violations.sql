-- Finite values breaking physical limits, per model, UTC day, collection and variable.
WITH kept AS (
    SELECT g.* FROM grid_values g JOIN model_catalog c ON g.model = c.model
    WHERE list_contains(c.collections, g.collection) AND NOT list_contains(c.excluded, g.variable)
), cells AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (
        PARTITION BY model, collection, variable, time, level, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN value IS NULL OR isnan(value) THEN 1 ELSE 0 END,
                 CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE value END DESC) = 1
)
SELECT x.model, CAST(timezone('UTC', x.time) AS DATE) AS day, x.collection, x.variable,
       count(*) FILTER (WHERE isfinite(x.value)) AS n,
       count(*) FILTER (WHERE isfinite(x.value) AND v.is_positive AND x.value < 0) AS n_negative,
       count(*) FILTER (WHERE isfinite(x.value) AND v.is_fractional
                        AND (x.value < 0 OR x.value > 1)) AS n_outside,
       bool_or(v.is_priority) AS is_priority
FROM cells x JOIN var_constraints v ON x.variable = v.variable
GROUP BY ALL

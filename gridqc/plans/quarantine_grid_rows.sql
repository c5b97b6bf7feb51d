-- Landed rows no summary may use, with the first reason that applies.
SELECT path, model, collection, variable, time, level, lat, lon, value, reason
FROM (
    SELECT g.*,
        CASE
            WHEN c.model IS NULL THEN 'unknown_model'
            WHEN NOT list_contains(c.collections, g.collection) THEN 'off_catalog'
            WHEN list_contains(c.excluded, g.variable) THEN 'excluded'
            WHEN NOT (g.lat BETWEEN -90 AND 90) OR NOT (g.lon BETWEEN -180 AND 180)
                 OR isnan(g.lat) OR isnan(g.lon) THEN 'bad_coordinate'
            WHEN g.value IS NULL OR isnan(g.value) THEN 'missing'
            WHEN isinf(g.value) THEN 'infinite'
        END AS reason
    FROM grid_values g LEFT JOIN model_catalog c ON g.model = c.model
)
WHERE reason IS NOT NULL

-- Cells per slice, each in exactly one latitude band.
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
SELECT x.model, x.collection, x.variable, x.level, s.stratum, count(*) AS n_cells,
       count(*) FILTER (isfinite(x.value)) AS n_finite
FROM cells x JOIN lat_strata s ON x.lat >= s.lat_min AND (x.lat < s.lat_max
    OR (x.lat = s.lat_max AND s.lat_max = (SELECT max(lat_max) FROM lat_strata)))
GROUP BY ALL

-- Count, mean, population deviation and extremes of finite values per slice and UTC day.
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
    SELECT x.model, CAST(timezone('UTC', x.time) AS DATE) AS day, x.collection, x.variable,
           x.level, s.stratum, CASE WHEN isfinite(x.value) THEN x.value END AS v
    FROM cells x JOIN lat_strata s ON x.lat BETWEEN s.lat_min AND s.lat_max
)
SELECT model, day, collection, variable, level, stratum, count(v) AS n, avg(v) AS mean,
       stddev_pop(v) AS std, min(v) AS vmin, max(v) AS vmax
FROM f GROUP BY ALL

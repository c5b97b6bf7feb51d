-- Latitude rows of one slice per time step on 2024-02-15, with a shared colour range.
WITH kept AS (
    SELECT g.*, c.cadence FROM grid_values g JOIN model_catalog c ON g.model = c.model
    WHERE list_contains(c.collections, g.collection) AND NOT list_contains(c.excluded, g.variable)
      AND g.model = 'FCST9' AND CAST(timezone('UTC', g.time) AS DATE) = DATE '2024-02-15'
), cells AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (
        PARTITION BY model, collection, variable, time, level, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN value IS NULL OR isnan(value) THEN 1 ELSE 0 END,
                 CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE value END DESC) = 1
), sc AS (
    SELECT x.*, s.stratum FROM cells x JOIN lat_strata s ON x.lat BETWEEN s.lat_min AND s.lat_max
), s AS (
    SELECT * FROM sc WHERE collection = 'inst_prf3d' AND variable = 'tair' AND level = 850.0
                       AND stratum = 'Strat2'
), rng AS (
    SELECT min(value) FILTER (WHERE isfinite(value)) AS vmin,
           max(value) FILTER (WHERE isfinite(value)) AS vmax FROM s
)
SELECT CAST(dense_rank() OVER (ORDER BY time) AS INTEGER) AS frame, time, lat,
       list(lon ORDER BY lon) AS lons,
       list(CASE WHEN value IS NULL OR isnan(value) THEN NULL ELSE value END ORDER BY lon) AS "values",
       any_value(rng.vmin) AS vmin, any_value(rng.vmax) AS vmax
FROM s, rng
GROUP BY time, lat

-- Every cell behind two chosen FCST9 slices in February 2024, missing values kept.
WITH kept AS (
    SELECT g.*, c.cadence FROM grid_values g JOIN model_catalog c ON g.model = c.model
    WHERE list_contains(c.collections, g.collection) AND NOT list_contains(c.excluded, g.variable)
      AND g.model = 'FCST9'
      AND CAST(timezone('UTC', g.time) AS DATE) >= DATE '2024-02-01'
      AND CAST(timezone('UTC', g.time) AS DATE) < DATE '2024-03-01'
), cells AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (
        PARTITION BY model, collection, variable, time, level, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN value IS NULL OR isnan(value) THEN 1 ELSE 0 END,
                 CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE value END DESC) = 1
), sc AS (
    SELECT x.*, s.stratum FROM cells x JOIN lat_strata s ON x.lat BETWEEN s.lat_min AND s.lat_max
)
SELECT model, collection, variable, level, stratum, time, lat, lon, value FROM sc
WHERE (collection = 'inst_prf3d' AND variable = 'tair' AND level = 850.0 AND stratum = 'Strat2')
   OR (collection = 'tavg_chm2d' AND variable = 'so2col' AND level IS NULL AND stratum = 'Strat8')

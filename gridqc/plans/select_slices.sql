-- Cells of FCST9 tair at 500 hPa, latitudes -45 to -20, February 2024.
WITH kept AS (
    SELECT g.*, c.cadence FROM grid_values g JOIN model_catalog c ON g.model = c.model
    WHERE list_contains(c.collections, g.collection) AND NOT list_contains(c.excluded, g.variable)
      AND g.model = 'FCST9' AND g.variable = 'tair' AND g.level = 500.0
      AND g.lat BETWEEN -45.0 AND -20.0
      AND CAST(timezone('UTC', g.time) AS DATE) >= DATE '2024-02-01'
      AND CAST(timezone('UTC', g.time) AS DATE) < DATE '2024-03-01'
), cells AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (
        PARTITION BY model, collection, variable, time, level, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN value IS NULL OR isnan(value) THEN 1 ELSE 0 END,
                 CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE value END DESC) = 1
)
SELECT collection, time, lat, lon, value FROM cells

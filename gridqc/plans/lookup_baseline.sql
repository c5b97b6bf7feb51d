-- For every slice of February 2024, the baseline quantiles of February 2023, if stored.
WITH kept AS (
    SELECT g.*, c.cadence FROM grid_values g JOIN model_catalog c ON g.model = c.model
    WHERE list_contains(c.collections, g.collection) AND NOT list_contains(c.excluded, g.variable)
      AND CAST(timezone('UTC', g.time) AS DATE) >= DATE '2024-02-01'
      AND CAST(timezone('UTC', g.time) AS DATE) < DATE '2024-03-01'
), slices AS (
    SELECT DISTINCT k.model, k.collection, k.variable, k.level, s.stratum
    FROM kept k JOIN lat_strata s ON k.lat BETWEEN s.lat_min AND s.lat_max
), b AS (
    SELECT DISTINCT model, collection, variable, level, stratum, quantiles, quantile_list
    FROM baselines WHERE year = 2023 AND month = 2
)
SELECT s.model, s.collection, s.variable, s.level, s.stratum, b.model IS NOT NULL AS found,
       b.quantiles, b.quantile_list
FROM slices s LEFT JOIN b ON s.model = b.model AND s.collection = b.collection
    AND s.variable = b.variable AND s.level IS NOT DISTINCT FROM b.level AND s.stratum = b.stratum

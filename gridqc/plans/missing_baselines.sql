-- Slices of 2024-03-15 without a usable baseline for a reference month.
WITH kept AS (
    SELECT g.*, c.cadence FROM grid_values g JOIN model_catalog c ON g.model = c.model
    WHERE list_contains(c.collections, g.collection) AND NOT list_contains(c.excluded, g.variable)
      AND CAST(timezone('UTC', g.time) AS DATE) >= DATE '2024-03-01'
      AND CAST(timezone('UTC', g.time) AS DATE) < DATE '2024-04-01'
      AND (c.cadence <> 'day' OR CAST(timezone('UTC', g.time) AS DATE) = DATE '2024-03-15')
), slices AS (
    SELECT DISTINCT k.model, k.collection, k.variable, k.level, s.stratum
    FROM kept k JOIN lat_strata s ON k.lat BETWEEN s.lat_min AND s.lat_max
), refs AS (
    SELECT slices.*, r AS reference_month
    FROM slices, (SELECT unnest([DATE '2023-02-01', DATE '2023-03-01', DATE '2023-04-01']) AS r)
), b AS (
    SELECT DISTINCT model, make_date(year, month, 1) AS reference_month, collection, variable,
           level, stratum, quantiles IS NOT NULL AND quantile_list IS NOT NULL AS usable
    FROM baselines
)
SELECT r.model, r.reference_month, r.collection, r.variable, r.level, r.stratum,
       b.usable IS NOT NULL AS stored_incomplete
FROM refs r LEFT JOIN b ON r.model = b.model AND r.reference_month = b.reference_month
    AND r.collection = b.collection AND r.variable = b.variable
    AND r.level IS NOT DISTINCT FROM b.level AND r.stratum = b.stratum
WHERE NOT coalesce(b.usable, false)

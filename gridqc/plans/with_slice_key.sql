-- Printable identifier of every slice present in the raw data.
WITH kept AS (
    SELECT g.*, c.cadence FROM grid_values g JOIN model_catalog c ON g.model = c.model
    WHERE list_contains(c.collections, g.collection) AND NOT list_contains(c.excluded, g.variable)
      
), slices AS (
    SELECT DISTINCT k.model, k.collection, k.variable, k.level, s.stratum
    FROM kept k JOIN lat_strata s ON k.lat BETWEEN s.lat_min AND s.lat_max
)
SELECT model, collection, variable, level, stratum,
       collection || '|' || variable || '|' || coalesce(CAST(level AS VARCHAR), 'None') || '|'
           || stratum AS id_string
FROM slices

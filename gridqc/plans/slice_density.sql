-- The slice-month histogram scaled to unit area.
WITH kept AS (
    SELECT g.*, c.cadence FROM grid_values g JOIN model_catalog c ON g.model = c.model
    WHERE list_contains(c.collections, g.collection) AND NOT list_contains(c.excluded, g.variable)
      
), cells AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (
        PARTITION BY model, collection, variable, time, level, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN value IS NULL OR isnan(value) THEN 1 ELSE 0 END,
                 CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE value END DESC) = 1
), sc AS (
    SELECT x.*, s.stratum FROM cells x JOIN lat_strata s ON x.lat BETWEEN s.lat_min AND s.lat_max
), f AS (
    SELECT model, CAST(date_trunc('month', timezone('UTC', time)) AS DATE) AS month, collection,
           variable, level, stratum, value
    FROM sc WHERE isfinite(value)
), bounds AS (
    SELECT model, month, collection, variable, level, stratum, count(*) AS n,
           CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
           CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
    FROM f GROUP BY ALL
), binned AS (
    SELECT f.model, f.month, f.collection, f.variable, f.level, f.stratum,
           CAST(1 + len(list_filter(range(1, 100), lambda i: f.value >= b.lo + i * ((b.hi - b.lo) / 100.0)))
                AS INTEGER) AS bin
    FROM f JOIN bounds b ON f.model = b.model AND f.month = b.month AND f.collection = b.collection
        AND f.variable = b.variable AND f.level IS NOT DISTINCT FROM b.level AND f.stratum = b.stratum
), counts AS (SELECT *, count(*) AS c FROM binned GROUP BY ALL),
all_bins AS (SELECT bounds.*, CAST(unnest(range(1, 101)) AS INTEGER) AS bin FROM bounds)
SELECT a.model, a.month, a.collection, a.variable, a.level, a.stratum, a.bin,
       a.lo + (a.bin - 1) * ((a.hi - a.lo) / 100.0) AS bin_lo,
       CASE WHEN a.bin = 100 THEN a.hi ELSE a.lo + a.bin * ((a.hi - a.lo) / 100.0) END AS bin_hi,
       coalesce(c.c, 0) / (a.n * ((CASE WHEN a.bin = 100 THEN a.hi
                                       ELSE a.lo + a.bin * ((a.hi - a.lo) / 100.0) END)
                                 - (a.lo + (a.bin - 1) * ((a.hi - a.lo) / 100.0)))) AS density
FROM all_bins a LEFT JOIN counts c ON a.model = c.model AND a.month = c.month
    AND a.collection = c.collection AND a.variable = c.variable
    AND a.level IS NOT DISTINCT FROM c.level AND a.stratum = c.stratum AND a.bin = c.bin

-- One row per cell: latest ingested_at, then larger value (missing lowest), then smaller path;
-- copies equal in all of those prefer present units, then the smaller units text.
SELECT model, collection, variable, time, level, lat, lon, value, units, path, ingested_at,
       n_copies
FROM (
    SELECT *, count(*) OVER w AS n_copies,
           row_number() OVER (w ORDER BY ingested_at DESC,
               CASE WHEN value IS NULL OR isnan(value) THEN 1 ELSE 0 END,
               CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE value END DESC,
               path, units IS NULL, units) AS rn
    FROM grid_values
    WINDOW w AS (PARTITION BY model, collection, variable, time, level, lat, lon)
)
WHERE rn = 1

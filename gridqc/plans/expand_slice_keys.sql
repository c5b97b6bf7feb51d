-- Stored slice identifiers split into typed parts, with stratum bounds or an error.
WITH ids AS (
    SELECT DISTINCT id_string, string_split(id_string, '|') AS parts FROM baselines
), x AS (
    SELECT id_string, parts, len(parts) = 4 AS fok,
           CASE WHEN len(parts) = 4 AND parts[3] <> 'None' THEN TRY_CAST(parts[3] AS DOUBLE) END
               AS level,
           len(parts) = 4 AND (parts[3] = 'None' OR TRY_CAST(parts[3] AS DOUBLE) IS NOT NULL) AS lok
    FROM ids
)
SELECT x.id_string,
       CASE WHEN fok THEN parts[1] END AS collection,
       CASE WHEN fok THEN parts[2] END AS variable,
       x.level,
       CASE WHEN fok AND s.stratum IS NOT NULL THEN s.stratum END AS stratum,
       CASE WHEN fok AND s.stratum IS NOT NULL THEN s.lat_min END AS lat_min,
       CASE WHEN fok AND s.stratum IS NOT NULL THEN s.lat_max END AS lat_max,
       CASE WHEN NOT fok THEN 'fields' WHEN NOT lok THEN 'level'
            WHEN s.stratum IS NULL THEN 'stratum' END AS error
FROM x LEFT JOIN lat_strata s ON fok AND s.stratum = x.parts[4]

-- Legacy centroid rows regrouped into one digest per field UUID and month.
WITH r AS (SELECT DISTINCT field_uuid, year, month, seq, mean, weight FROM legacy_centroids)
SELECT field_uuid, year, month, CAST(count(*) AS INTEGER) AS n_centroids,
       sum(weight) AS total_weight, min(mean) AS vmin, max(mean) AS vmax,
       300 AS compression,
       list({'mean': mean, 'weight': weight} ORDER BY seq) AS centroids
FROM r GROUP BY ALL

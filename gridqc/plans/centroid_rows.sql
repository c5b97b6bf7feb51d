-- One row per stored centroid with its running weight and mid-rank.
WITH b AS (
    SELECT DISTINCT model, year, month, id_string, centroids FROM baselines
    WHERE centroids IS NOT NULL
), c AS (
    SELECT model, year, month, id_string, CAST(generate_subscripts(centroids, 1) - 1 AS INTEGER)
           AS position, unnest(centroids) AS ce
    FROM b
)
SELECT model, year, month, id_string, position, ce.mean AS mean, ce.weight AS weight,
       sum(ce.weight) OVER w AS cum_weight, sum(ce.weight) OVER w - ce.weight / 2 AS mid_rank
FROM c
WINDOW w AS (PARTITION BY model, year, month, id_string ORDER BY position
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)

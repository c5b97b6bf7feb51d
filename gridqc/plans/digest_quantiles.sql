-- Each stored baseline's quantiles recomputed from its centroids on the 29-point grid.
WITH b AS (
    SELECT DISTINCT model, year, month, id_string, vmin, vmax, centroids FROM baselines
    WHERE centroids IS NOT NULL AND len(centroids) > 0
), c AS (
    SELECT model, year, month, id_string, vmin, vmax, generate_subscripts(centroids, 1) AS i,
           unnest(centroids) AS ce
    FROM b
), cum AS (
    SELECT *, sum(ce.weight) OVER (PARTITION BY model, year, month, id_string ORDER BY i
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
           sum(ce.weight) OVER (PARTITION BY model, year, month, id_string) AS n
    FROM c
), knots AS (
    SELECT model, year, month, id_string, i, cw - ce.weight / 2 AS r, ce.mean AS v, n, vmin, vmax
    FROM cum
    UNION ALL
    SELECT DISTINCT model, year, month, id_string, 0, 0.0, vmin, n, vmin, vmax FROM cum
    UNION ALL
    SELECT DISTINCT model, year, month, id_string, 1000000, n, vmax, n, vmin, vmax FROM cum
), grid AS (
    SELECT unnest([1e-7, 1e-6, 1e-5, 1e-4, 1e-3, 1e-2, 0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40,
                   0.45, 0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.99, 0.999,
                   0.9999, 0.99999, 0.999999, 0.9999999]) AS p
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY model, year, month, id_string ORDER BY i) AS k,
           count(*) OVER (PARTITION BY model, year, month, id_string) AS nk
    FROM knots
), pj AS (
    SELECT model, year, month, id_string, p, n * p AS at_rank, any_value(nk) AS nk,
           count(*) FILTER (WHERE r <= n * p) AS j, any_value(vmin) AS vmin,
           any_value(vmax) AS vmax
    FROM ordered, grid
    GROUP BY model, year, month, id_string, p, n
)
SELECT pj.model, pj.year, pj.month, pj.id_string, pj.p,
       least(greatest(
           CASE WHEN pj.j >= pj.nk THEN kl.v
                WHEN pj.j <= 0 THEN kf.v
                ELSE k0.v + (k1.v - k0.v) * CASE WHEN k1.r = k0.r THEN 0.0
                                                 ELSE (pj.at_rank - k0.r) / (k1.r - k0.r) END
           END, pj.vmin), pj.vmax) AS value
FROM pj
LEFT JOIN ordered k0 ON k0.model = pj.model AND k0.year = pj.year AND k0.month = pj.month
    AND k0.id_string = pj.id_string AND k0.k = pj.j
LEFT JOIN ordered k1 ON k1.model = pj.model AND k1.year = pj.year AND k1.month = pj.month
    AND k1.id_string = pj.id_string AND k1.k = pj.j + 1
LEFT JOIN ordered kf ON kf.model = pj.model AND kf.year = pj.year AND kf.month = pj.month
    AND kf.id_string = pj.id_string AND kf.k = 1
LEFT JOIN ordered kl ON kl.model = pj.model AND kl.year = pj.year AND kl.month = pj.month
    AND kl.id_string = pj.id_string AND kl.k = pj.nk

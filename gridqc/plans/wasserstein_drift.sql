-- Area between each slice's exact February 2024 quantile curve and its February 2023 baseline curve.
WITH kept AS (
    SELECT g.* FROM grid_values g JOIN model_catalog c ON g.model = c.model
    WHERE list_contains(c.collections, g.collection) AND NOT list_contains(c.excluded, g.variable)
      AND CAST(timezone('UTC', g.time) AS DATE) >= DATE '2024-02-01'
      AND CAST(timezone('UTC', g.time) AS DATE) < DATE '2024-03-01'
), cells AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (
        PARTITION BY model, collection, variable, time, level, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN value IS NULL OR isnan(value) THEN 1 ELSE 0 END,
                 CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE value END DESC) = 1
), sc AS (
    SELECT x.model, x.collection, x.variable, x.level, s.stratum, x.value
    FROM cells x JOIN lat_strata s ON x.lat BETWEEN s.lat_min AND s.lat_max
    WHERE isfinite(x.value)
), ub AS (
    SELECT DISTINCT model, collection, variable, level, stratum, quantiles, quantile_list, centroids
    FROM baselines
    WHERE year = 2023 AND month = 2 AND quantiles IS NOT NULL AND quantile_list IS NOT NULL
), cur AS (
    SELECT model, collection, variable, level, stratum, count(*) AS n,
           list(value ORDER BY value) AS xs
    FROM sc GROUP BY ALL
), pts AS (
    SELECT model, collection, variable, level, stratum, unnest(quantile_list) AS p,
           unnest(quantiles) AS bv
    FROM ub
), q AS (
    SELECT b.*, a.n, a.xs, (a.n - 1) * b.p AS pos,
           CAST(floor((a.n - 1) * b.p) AS BIGINT) AS r0
    FROM pts b JOIN cur a ON a.model = b.model AND a.collection = b.collection AND a.variable = b.variable
        AND a.level IS NOT DISTINCT FROM b.level AND a.stratum = b.stratum
    WHERE b.p IS NOT NULL
), v AS (
    SELECT model, collection, variable, level, stratum, p, n,
           abs(CASE WHEN xs[r0 + 1] = xs[least(r0 + 1, n - 1) + 1] THEN xs[r0 + 1]
                    ELSE xs[r0 + 1] + (xs[least(r0 + 1, n - 1) + 1] - xs[r0 + 1]) * (pos - r0)
               END - bv) AS d
    FROM q
), seg AS (
    SELECT *, (lead(p) OVER w - p) * (lead(d) OVER w + d) / 2 AS s
    FROM v WINDOW w AS (PARTITION BY model, collection, variable, level, stratum ORDER BY p)
), dist AS (
    SELECT model, collection, variable, level, stratum, max(n) AS n,
           coalesce(sum(s), 0.0) AS distance
    FROM seg GROUP BY ALL
), cstats AS (
    SELECT model, collection, variable, level, stratum,
           list_sum(list_transform(centroids, lambda c: c.weight)) AS w,
           list_sum(list_transform(centroids, lambda c: c.weight * c.mean)) AS mw, centroids
    FROM ub
), std AS (
    SELECT model, collection, variable, level, stratum,
           sqrt(list_sum(list_transform(centroids, lambda c: c.weight * (c.mean - mw / w)
                                                            * (c.mean - mw / w))) / w) AS baseline_std
    FROM cstats
)
SELECT a.model, a.collection, a.variable, a.level, a.stratum, a.n, a.distance, b.baseline_std,
       CASE WHEN b.baseline_std <> 0 THEN a.distance / b.baseline_std END AS scaled
FROM dist a JOIN std b ON a.model = b.model AND a.collection = b.collection AND a.variable = b.variable
        AND a.level IS NOT DISTINCT FROM b.level AND a.stratum = b.stratum

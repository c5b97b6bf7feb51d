-- Population stability index of February 2024 values over the February 2023 baseline deciles.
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
), pts AS (
    SELECT model, collection, variable, level, stratum, unnest(quantile_list) AS sp,
           unnest(quantiles) AS v, generate_subscripts(quantile_list, 1) AS i
    FROM ub
), near AS (
    SELECT model, collection, variable, level, stratum, q, v
    FROM pts, (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q)
    QUALIFY row_number() OVER (PARTITION BY model, collection, variable, level, stratum, q
                               ORDER BY coalesce(abs(sp - q), 'inf'::DOUBLE), i) = 1
), edges AS (
    SELECT model, collection, variable, level, stratum, v, min(q) AS ep
    FROM near WHERE v IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY model, collection, variable, level, stratum
                                      ORDER BY v, ep) - 1 AS INTEGER) AS k,
           count(*) OVER (PARTITION BY model, collection, variable, level, stratum) AS m
    FROM edges
), cur_n AS (
    SELECT model, collection, variable, level, stratum, count(*) AS n FROM sc GROUP BY ALL
), bins AS (
    SELECT r.model, r.collection, r.variable, r.level, r.stratum, r.m, c.n,
           CAST(unnest(range(0, r.m + 1)) AS INTEGER) AS bin
    FROM (SELECT DISTINCT model, collection, variable, level, stratum, m FROM ranked) r
    JOIN cur_n c ON r.model = c.model AND r.collection = c.collection AND r.variable = c.variable
        AND r.level IS NOT DISTINCT FROM c.level AND r.stratum = c.stratum
), bounds AS (
    SELECT b.*,
           CASE WHEN b.bin = 0 THEN 0.0 ELSE lo.ep END AS lo_p,
           CASE WHEN b.bin = b.m THEN 1.0 ELSE hi.ep END AS hi_p
    FROM bins b
    LEFT JOIN ranked lo ON lo.model = b.model AND lo.collection = b.collection
        AND lo.variable = b.variable AND lo.level IS NOT DISTINCT FROM b.level
        AND lo.stratum = b.stratum AND lo.k = b.bin - 1
    LEFT JOIN ranked hi ON hi.model = b.model AND hi.collection = b.collection
        AND hi.variable = b.variable AND hi.level IS NOT DISTINCT FROM b.level
        AND hi.stratum = b.stratum AND hi.k = b.bin
), binned AS (
    SELECT x.model, x.collection, x.variable, x.level, x.stratum,
           CAST(count(e.v) AS INTEGER) AS bin
    FROM (SELECT *, row_number() OVER () AS rid FROM sc) x
    LEFT JOIN edges e ON e.model = x.model AND e.collection = x.collection
        AND e.variable = x.variable AND e.level IS NOT DISTINCT FROM x.level
        AND e.stratum = x.stratum AND e.v < x.value
    GROUP BY x.rid, x.model, x.collection, x.variable, x.level, x.stratum
), counts AS (SELECT *, count(*) AS c FROM binned GROUP BY ALL),
shares AS (
    SELECT b.model, b.collection, b.variable, b.level, b.stratum, b.m,
           greatest(coalesce(c.c, 0) / b.n, 1e-6) AS a, greatest(b.hi_p - b.lo_p, 1e-6) AS e
    FROM bounds b LEFT JOIN counts c ON c.model = b.model AND c.collection = b.collection
        AND c.variable = b.variable AND c.level IS NOT DISTINCT FROM b.level
        AND c.stratum = b.stratum AND c.bin = b.bin
)
SELECT model, collection, variable, level, stratum, CAST(max(m) + 1 AS INTEGER) AS n_bins,
       sum((a - e) * ln(a / e)) AS psi, sum((a - e) * ln(a / e)) > 1.5 AS drifted
FROM shares GROUP BY ALL

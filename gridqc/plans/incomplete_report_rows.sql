-- Rows of the 2024-02-15 violation report with a NULL field (level may be NULL) or a NaN double.
SELECT * FROM (
WITH cat AS (
    SELECT model, cadence, unnest(collections) AS collection FROM model_catalog
), exc AS (
    SELECT model, unnest(excluded) AS variable FROM model_catalog
), rows_in AS (
    SELECT g.model, g.collection, g.variable, g.time, g.level, g.lat, g.lon, g.value,
           g.ingested_at, c.cadence
    FROM grid_values g JOIN cat c ON g.model = c.model AND g.collection = c.collection
    WHERE NOT EXISTS (SELECT 1 FROM exc e WHERE e.model = g.model AND e.variable = g.variable)
      AND CAST(timezone('UTC', g.time) AS DATE) >= DATE '2024-02-01'
      AND CAST(timezone('UTC', g.time) AS DATE) < DATE '2024-03-01'
      AND (c.cadence <> 'day' OR CAST(timezone('UTC', g.time) AS DATE) = DATE '2024-02-15')
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY model, collection, variable, time, level, lat, lon
        ORDER BY ingested_at DESC,
                 CASE WHEN value IS NULL OR isnan(value) THEN 1 ELSE 0 END,
                 CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE value END DESC) AS rn
    FROM rows_in
), cells AS (
    SELECT r.model, r.collection, r.variable, r.level, s.stratum, r.value,
           CASE WHEN r.cadence = 'day' THEN DATE '2024-02-15' ELSE DATE '2024-02-01' END AS period
    FROM ranked r JOIN lat_strata s ON r.lat BETWEEN s.lat_min AND s.lat_max
    WHERE r.rn = 1
), ub AS (
    SELECT DISTINCT ON (model, year, month, id_string) *
    FROM baselines
    WHERE quantiles IS NOT NULL AND quantile_list IS NOT NULL
      AND make_date(year, month, 1) IN (DATE '2023-01-01', DATE '2023-02-01', DATE '2023-03-01')
), pts AS (
    SELECT model, year, month, collection, variable, level, stratum,
           unnest(quantile_list) AS p, unnest(quantiles) AS v,
           generate_subscripts(quantile_list, 1) AS i
    FROM ub
), qs AS (
    SELECT unnest([1e-7, 1e-4, 0.5, 0.9999, 0.9999999]) AS q
), near AS (
    SELECT pts.*, qs.q, row_number() OVER (
        PARTITION BY model, year, month, collection, variable, level, stratum, q
        ORDER BY coalesce(abs(p - q), 'inf'::DOUBLE), i) AS rn
    FROM pts, qs
), qv AS (
    SELECT model, year, month, collection, variable, level, stratum,
           max(CASE WHEN q = 1e-7 THEN v END) AS o_lo,
           max(CASE WHEN q = 1e-4 THEN v END) AS i_lo,
           max(CASE WHEN q = 0.5 THEN v END) AS med,
           max(CASE WHEN q = 0.9999 THEN v END) AS i_hi,
           max(CASE WHEN q = 0.9999999 THEN v END) AS o_hi
    FROM near WHERE rn = 1
    GROUP BY ALL
), fences AS (
    SELECT ub.model, make_date(ub.year, ub.month, 1) AS reference_month, ub.collection,
           ub.variable, ub.level, ub.stratum, ub.quantiles, ub.quantile_list,
           qv.o_lo - (qv.i_lo - qv.o_lo) * 1.5 - (qv.med - qv.o_lo) / 6.0 AS fence_low,
           qv.o_hi + (qv.o_hi - qv.i_hi) * 1.5 + (qv.o_hi - qv.med) / 6.0 AS fence_high
    FROM ub JOIN qv ON ub.model = qv.model AND ub.year = qv.year AND ub.month = qv.month
        AND ub.collection = qv.collection AND ub.variable = qv.variable
        AND ub.level IS NOT DISTINCT FROM qv.level AND ub.stratum = qv.stratum
)
SELECT c.model, c.period, f.reference_month,
       c.collection || '|' || c.variable || '|'
           || coalesce(CAST(c.level AS VARCHAR), 'None') || '|' || c.stratum AS id_string,
       c.collection, c.variable, c.level, c.stratum,
       CAST(count(*) FILTER (WHERE isfinite(c.value)) AS BIGINT) AS n_finite,
       CAST(count(*) FILTER (WHERE isfinite(c.value) AND c.value < f.fence_low) AS BIGINT)
           AS no_of_violations_left,
       CAST(count(*) FILTER (WHERE isfinite(c.value) AND c.value > f.fence_high) AS BIGINT)
           AS no_of_violations_right,
       CAST(count(*) FILTER (WHERE isfinite(c.value)
           AND (c.value < f.fence_low OR c.value > f.fence_high)) AS BIGINT)
           AS no_of_total_violations,
       any_value(f.fence_low) AS fence_low, any_value(f.fence_high) AS fence_high,
       any_value(f.quantiles) AS quantile_values, any_value(f.quantile_list) AS q_list
FROM cells c JOIN fences f
  ON c.model = f.model AND c.collection = f.collection AND c.variable = f.variable
 AND c.level IS NOT DISTINCT FROM f.level AND c.stratum = f.stratum
GROUP BY c.model, c.period, f.reference_month, c.collection, c.variable, c.level, c.stratum
) r
WHERE model IS NULL OR period IS NULL OR reference_month IS NULL OR id_string IS NULL
   OR collection IS NULL OR variable IS NULL OR stratum IS NULL OR isnan(level)
   OR n_finite IS NULL OR no_of_violations_left IS NULL OR no_of_violations_right IS NULL
   OR no_of_total_violations IS NULL OR fence_low IS NULL OR isnan(fence_low)
   OR fence_high IS NULL OR isnan(fence_high) OR quantile_values IS NULL OR q_list IS NULL

-- Violation reports of every day of March 2024 (day cadence) or the month (month cadence).
WITH kept AS (
    SELECT g.*, c.cadence FROM grid_values g JOIN model_catalog c ON g.model = c.model
    WHERE list_contains(c.collections, g.collection) AND NOT list_contains(c.excluded, g.variable)
      AND CAST(timezone('UTC', g.time) AS DATE) >= DATE '2024-03-01'
      AND CAST(timezone('UTC', g.time) AS DATE) < DATE '2024-04-01'
), cells AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (
        PARTITION BY model, collection, variable, time, level, lat, lon
        ORDER BY ingested_at DESC, CASE WHEN value IS NULL OR isnan(value) THEN 1 ELSE 0 END,
                 CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE value END DESC) = 1
), sc AS (
    SELECT x.*, s.stratum FROM cells x JOIN lat_strata s ON x.lat BETWEEN s.lat_min AND s.lat_max
), ub AS (
    SELECT DISTINCT model, year, month, id_string, collection, variable, level, stratum,
           quantiles, quantile_list
    FROM baselines WHERE quantiles IS NOT NULL AND quantile_list IS NOT NULL AND make_date(year, month, 1) IN (DATE '2023-02-01', DATE '2023-03-01', DATE '2023-04-01')
), pts AS (
    SELECT model, year, month, id_string, unnest(quantile_list) AS p, unnest(quantiles) AS v,
           generate_subscripts(quantile_list, 1) AS i
    FROM ub
), near AS (
    SELECT model, year, month, id_string, q, v
    FROM pts, (SELECT unnest([1e-7, 1e-4, 0.5, 0.9999, 0.9999999]) AS q)
    QUALIFY row_number() OVER (PARTITION BY model, year, month, id_string, q
                               ORDER BY coalesce(abs(p - q), 'inf'::DOUBLE), i) = 1
), qv AS (
    SELECT model, year, month, id_string,
           max(v) FILTER (WHERE q = 1e-7) AS o_lo, max(v) FILTER (WHERE q = 1e-4) AS i_lo,
           max(v) FILTER (WHERE q = 0.5) AS med, max(v) FILTER (WHERE q = 0.9999) AS i_hi,
           max(v) FILTER (WHERE q = 0.9999999) AS o_hi
    FROM near GROUP BY ALL
), fences AS (
    SELECT ub.model, make_date(ub.year, ub.month, 1) AS reference_month, ub.collection,
           ub.variable, ub.level, ub.stratum,
           qv.o_lo - (qv.i_lo - qv.o_lo) * 1.5 - (qv.med - qv.o_lo) / 6.0 AS fence_low,
           qv.o_hi + (qv.o_hi - qv.i_hi) * 1.5 + (qv.o_hi - qv.med) / 6.0 AS fence_high
    FROM ub JOIN qv USING (model, year, month, id_string)
), report AS (
    SELECT c.model, CASE WHEN c.cadence = 'day' THEN CAST(timezone('UTC', c.time) AS DATE) ELSE DATE '2024-03-01' END AS period, f.reference_month,
           c.collection || '|' || c.variable || '|' || coalesce(CAST(c.level AS VARCHAR), 'None')
               || '|' || c.stratum AS id_string,
           c.collection, c.variable, c.level, c.stratum,
           count(*) FILTER (WHERE isfinite(c.value)) AS n_finite,
           count(*) FILTER (WHERE isfinite(c.value) AND c.value < f.fence_low) AS no_of_violations_left,
           count(*) FILTER (WHERE isfinite(c.value) AND c.value > f.fence_high) AS no_of_violations_right,
           count(*) FILTER (WHERE isfinite(c.value) AND (c.value < f.fence_low OR c.value > f.fence_high))
               AS no_of_total_violations,
           any_value(f.fence_low) AS fence_low, any_value(f.fence_high) AS fence_high
    FROM sc c JOIN fences f
      ON c.model = f.model AND c.collection = f.collection AND c.variable = f.variable
     AND c.level IS NOT DISTINCT FROM f.level AND c.stratum = f.stratum
    GROUP BY ALL
)
SELECT * FROM report

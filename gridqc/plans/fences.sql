-- Low and high fence of every usable stored baseline.
WITH ub AS (
    SELECT DISTINCT model, year, month, id_string, quantiles, quantile_list FROM baselines
    WHERE quantiles IS NOT NULL AND quantile_list IS NOT NULL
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
)
SELECT model, year, month, id_string,
       o_lo - (i_lo - o_lo) * 1.5 - (med - o_lo) / 6.0 AS fence_low,
       o_hi + (o_hi - i_hi) * 1.5 + (o_hi - med) / 6.0 AS fence_high
FROM qv

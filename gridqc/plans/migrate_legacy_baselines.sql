-- Legacy digests under the slice keys whose name-based UUID they carry, with quantiles.
-- The UUID is version 3: MD5 of the namespace text 'legacy-field-ns:' followed by
-- 'model|collection|variable|level|stratum' (level -1 when absent), version digit 3,
-- variant digit 8 to b.
WITH keys AS (
    SELECT DISTINCT model, collection, variable, level, stratum,
           md5('legacy-field-ns:' || model || '|' || collection || '|' || variable || '|'
               || coalesce(CAST(level AS VARCHAR), '-1') || '|' || stratum) AS h
    FROM baselines
), mapped AS (
    SELECT *, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-'
              || substr('89ab', (position(substr(h, 17, 1) IN '0123456789abcdef') - 1) % 4 + 1, 1)
              || substr(h, 18, 3) || '-' || substr(h, 21, 12) AS field_uuid
    FROM keys
), r AS (
    SELECT DISTINCT field_uuid, year, month, seq, mean, weight FROM legacy_centroids
), d AS (
    SELECT field_uuid, year, month, sum(weight) AS n,
           arg_min(mean, seq) AS vmin, arg_max(mean, seq) AS vmax,
           list({'mean': mean, 'weight': weight} ORDER BY seq) AS centroids
    FROM r GROUP BY ALL
), knots AS (
    SELECT r.field_uuid, r.year, r.month, r.seq AS i,
           sum(r.weight) OVER (PARTITION BY r.field_uuid, r.year, r.month ORDER BY r.seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - r.weight / 2 AS rk,
           r.mean AS v
    FROM r
    UNION ALL
    SELECT field_uuid, year, month, -1, 0.0, vmin FROM d
    UNION ALL
    SELECT field_uuid, year, month, 9223372036854775807, n, vmax FROM d
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY field_uuid, year, month ORDER BY i) AS k,
           count(*) OVER (PARTITION BY field_uuid, year, month) AS nk
    FROM knots
), grid AS (
    SELECT unnest([1e-7, 1e-6, 1e-5, 1e-4, 1e-3, 1e-2, 0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40,
                   0.45, 0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.99, 0.999,
                   0.9999, 0.99999, 0.999999, 0.9999999]) AS p
), pj AS (
    SELECT o.field_uuid, o.year, o.month, g.p, d.n * g.p AS at_rank, any_value(o.nk) AS nk,
           count(*) FILTER (WHERE o.rk <= d.n * g.p) AS j, any_value(d.vmin) AS vmin,
           any_value(d.vmax) AS vmax
    FROM ordered o JOIN d USING (field_uuid, year, month), grid g
    GROUP BY o.field_uuid, o.year, o.month, g.p, d.n
), q AS (
    SELECT pj.field_uuid, pj.year, pj.month, pj.p,
           least(greatest(
               CASE WHEN pj.j >= pj.nk THEN kl.v
                    WHEN pj.j <= 0 THEN kf.v
                    ELSE k0.v + (k1.v - k0.v) * CASE WHEN k1.rk = k0.rk THEN 0.0
                                                     ELSE (pj.at_rank - k0.rk) / (k1.rk - k0.rk) END
               END, pj.vmin), pj.vmax) AS value
    FROM pj
    LEFT JOIN ordered k0 ON k0.field_uuid = pj.field_uuid AND k0.year = pj.year
        AND k0.month = pj.month AND k0.k = pj.j
    LEFT JOIN ordered k1 ON k1.field_uuid = pj.field_uuid AND k1.year = pj.year
        AND k1.month = pj.month AND k1.k = pj.j + 1
    LEFT JOIN ordered kf ON kf.field_uuid = pj.field_uuid AND kf.year = pj.year
        AND kf.month = pj.month AND kf.k = 1
    LEFT JOIN ordered kl ON kl.field_uuid = pj.field_uuid AND kl.year = pj.year
        AND kl.month = pj.month AND kl.k = pj.nk
), qs AS (
    SELECT field_uuid, year, month, list(value ORDER BY p) AS quantiles,
           list(p ORDER BY p) AS quantile_list
    FROM q GROUP BY ALL
)
SELECT m.model, d.year, d.month,
       m.collection || '|' || m.variable || '|' || coalesce(CAST(m.level AS VARCHAR), 'None') || '|'
           || m.stratum AS id_string,
       m.collection, m.variable, m.level, m.stratum, 300 AS compression, d.n AS total_weight,
       d.vmin, d.vmax, d.centroids, qs.quantiles, qs.quantile_list
FROM d JOIN mapped m USING (field_uuid) JOIN qs USING (field_uuid, year, month)

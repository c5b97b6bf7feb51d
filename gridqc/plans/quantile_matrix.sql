-- Stored quantiles of three chosen FCST9 slices of February 2023, one row per probability.
WITH b AS (
    SELECT DISTINCT id_string, quantiles, quantile_list FROM baselines
    WHERE model = 'FCST9' AND year = 2023 AND month = 2
      AND id_string IN ('inst_flx2d|tsurf|None|Strat1', 'inst_prf3d|tair|500.0|Strat4',
                        'tavg_chm2d|so2col|None|Strat8')
), pts AS (
    SELECT id_string, unnest(quantile_list) AS p, unnest(quantiles) AS v FROM b
)
SELECT p, max(v) FILTER (WHERE id_string = 'inst_flx2d|tsurf|None|Strat1') AS s1,
       max(v) FILTER (WHERE id_string = 'inst_prf3d|tair|500.0|Strat4') AS s2,
       max(v) FILTER (WHERE id_string = 'tavg_chm2d|so2col|None|Strat8') AS s3
FROM pts WHERE p IS NOT NULL GROUP BY p

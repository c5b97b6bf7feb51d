-- Stored baselines per model and month: rows, complete rows, variables, largest digest.
SELECT model, year, month, count(*) AS n_rows,
       count(*) FILTER (WHERE compression IS NOT NULL AND centroids IS NOT NULL
                        AND quantiles IS NOT NULL AND quantile_list IS NOT NULL) AS n_complete,
       count(DISTINCT variable) AS n_variables,
       CAST(max(len(centroids)) AS INTEGER) AS n_centroids_max
FROM baselines GROUP BY ALL

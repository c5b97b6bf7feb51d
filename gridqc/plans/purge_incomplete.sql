-- The baseline table without rows missing a required field.
SELECT model, year, month, id_string, collection, variable, level, stratum, compression,
       total_weight, vmin, vmax, centroids, quantiles, quantile_list
FROM baselines
WHERE model IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND id_string IS NOT NULL
  AND compression IS NOT NULL AND centroids IS NOT NULL AND quantiles IS NOT NULL
  AND quantile_list IS NOT NULL

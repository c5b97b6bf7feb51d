-- Stored baselines with a missing field, naming the missing fields in column order.
SELECT model, year, month, id_string, missing FROM (
    SELECT model, year, month, id_string, list_filter([
        CASE WHEN model IS NULL THEN 'model' END,
        CASE WHEN year IS NULL THEN 'year' END,
        CASE WHEN month IS NULL THEN 'month' END,
        CASE WHEN id_string IS NULL THEN 'id_string' END,
        CASE WHEN compression IS NULL THEN 'compression' END,
        CASE WHEN centroids IS NULL THEN 'centroids' END,
        CASE WHEN quantiles IS NULL THEN 'quantiles' END,
        CASE WHEN quantile_list IS NULL THEN 'quantile_list' END,
        CASE WHEN total_weight IS NULL OR isnan(total_weight) THEN 'total_weight' END,
        CASE WHEN vmin IS NULL OR isnan(vmin) THEN 'vmin' END,
        CASE WHEN vmax IS NULL OR isnan(vmax) THEN 'vmax' END], lambda x: x IS NOT NULL) AS missing
    FROM baselines)
WHERE len(missing) > 0

-- Distinct stored day digests failing a consistency check, with the checks they fail.
WITH d AS (SELECT DISTINCT * FROM day_digests), x AS (
    SELECT *, list_transform(centroids, lambda c: c.mean) AS ms,
           list_transform(centroids, lambda c: c.weight) AS ws
    FROM d
)
SELECT digest_path, model, period, tile, collection, variable, level, stratum, problems FROM (
    SELECT *, list_filter([
        CASE WHEN centroids IS NULL THEN 'null_centroids' END,
        CASE WHEN len(centroids) = 0 THEN 'empty' END,
        CASE WHEN len(ms) > 1 AND list_bool_or(list_transform(range(2, len(ms) + 1),
                  lambda i: ms[i] < ms[i - 1])) THEN 'not_sorted' END,
        CASE WHEN list_bool_or(list_transform(ws, lambda w: w <= 0)) THEN 'bad_weight' END,
        CASE WHEN len(ws) > 0 AND abs(list_sum(ws) - total_weight) > 1e-9 * abs(total_weight)
             THEN 'weight_sum' END,
        CASE WHEN list_bool_or(list_transform(ms, lambda m: m < vmin OR m > vmax)) THEN 'out_of_range' END,
        CASE WHEN compression IS NULL OR compression <= 0 THEN 'bad_compression' END
    ], lambda p: p IS NOT NULL) AS problems
    FROM x)
WHERE len(problems) > 0

-- Every file's latitude axis classified, with the pairs breaking the majority direction.
WITH d AS (
    SELECT path, len(lat_axis) AS n,
           list_transform(range(2, len(lat_axis) + 1), lambda i: lat_axis[i] - lat_axis[i - 1]) AS diffs
    FROM file_manifest
), c AS (
    SELECT path, n, len(diffs) AS m, len(list_filter(diffs, lambda x: x > 0)) AS up,
           len(list_filter(diffs, lambda x: x < 0)) AS down
    FROM d
)
SELECT path,
       CASE WHEN n >= 2 AND up = m THEN 'ascending' WHEN n >= 2 AND down = m THEN 'descending'
            ELSE 'invalid' END AS "order",
       CAST(least(up, down) + (m - up - down) AS INTEGER) AS n_bad
FROM c

-- Usable digests per payload file, and which files must be skipped.
WITH d AS (SELECT DISTINCT * FROM day_digests)
SELECT digest_path, count(*) AS n_digests,
       count(*) FILTER (WHERE centroids IS NULL) AS n_unreadable,
       count(*) FILTER (WHERE centroids IS NOT NULL AND len(centroids) = 0) AS n_empty,
       count(*) FILTER (WHERE centroids IS NOT NULL AND len(centroids) > 0) AS n_usable,
       CASE WHEN count(*) FILTER (WHERE centroids IS NOT NULL AND len(centroids) > 0) = 0 THEN 'skip'
            WHEN count(*) FILTER (WHERE centroids IS NOT NULL AND len(centroids) > 0) < count(*)
                THEN 'partial'
            ELSE 'ok' END AS status
FROM d GROUP BY digest_path

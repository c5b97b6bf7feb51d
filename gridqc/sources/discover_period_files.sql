-- Grid files of every day of February 2024 for FCST9 and inst_prf3d, each once.
WITH days AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-02-29',
                                       INTERVAL 1 DAY)) AS DATE) AS day
), dirs AS (
    SELECT DISTINCT c.model, rtrim(replace(replace(replace(c.dir_template, '%Y', strftime(d.day, '%Y')), '%m', strftime(d.day, '%m')), '%d', strftime(d.day, '%d')), '/') AS dir
    FROM model_catalog c, days d WHERE c.model = 'FCST9'
)
SELECT DISTINCT m.model, 'inst_prf3d' AS collection, m.path, m.file_date
FROM file_manifest m JOIN dirs ON m.model = dirs.model
WHERE regexp_extract(m.path, '^(.*)/[^/]*$', 1) = dirs.dir
  AND regexp_matches(regexp_extract(m.path, '[^/]*$', 0), '^.*inst_prf3d\.[0-9].*$')
  AND regexp_matches(m.path, '\.nc4?$')

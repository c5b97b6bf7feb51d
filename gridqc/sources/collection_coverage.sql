-- Claimed files per catalog collection, and files no collection claims, per model.
WITH days AS (SELECT DISTINCT model, file_date AS day FROM file_manifest),
dirs AS (
    SELECT DISTINCT c.model, rtrim(replace(replace(replace(c.dir_template, '%Y', strftime(d.day, '%Y')), '%m', strftime(d.day, '%m')), '%d', strftime(d.day, '%d')), '/') AS dir
    FROM model_catalog c JOIN days d ON c.model = d.model
), cols AS (SELECT model, unnest(collections) AS collection FROM model_catalog),
claimed AS (
    SELECT DISTINCT m.model, cols.collection, m.path
    FROM file_manifest m JOIN dirs ON m.model = dirs.model
        AND regexp_extract(m.path, '^(.*)/[^/]*$', 1) = dirs.dir
    JOIN cols ON cols.model = m.model
    WHERE regexp_matches(regexp_extract(m.path, '[^/]*$', 0),
                         '^.*' || regexp_escape(cols.collection) || '\.[0-9].*$')
      AND regexp_matches(m.path, '\.nc4?$')
)
SELECT cols.model, cols.collection,
       CASE WHEN count(cl.path) > 0 THEN 'ok' ELSE 'empty' END AS status,
       count(cl.path) AS n_files
FROM cols LEFT JOIN claimed cl ON cl.model = cols.model AND cl.collection = cols.collection
GROUP BY cols.model, cols.collection
UNION ALL
SELECT c.model, NULL AS collection, 'unclaimed' AS status,
       count(m.path) FILTER (WHERE m.path NOT IN (SELECT path FROM claimed)) AS n_files
FROM model_catalog c LEFT JOIN file_manifest m ON m.model = c.model
GROUP BY c.model

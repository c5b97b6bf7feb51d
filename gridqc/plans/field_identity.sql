-- Ten-part identity of each field slice with its observed bounding box, and its version-3
-- UUID in the DNS namespace (MD5 of the namespace bytes and the UTF-8 identity, version digit 3,
-- variant digit 8 to b).  Numbers are rounded to 6 places, with zero printed as 0.
WITH kept AS (
    SELECT g.* FROM grid_values g JOIN model_catalog c ON g.model = c.model
    WHERE list_contains(c.collections, g.collection) AND NOT list_contains(c.excluded, g.variable)
), s AS (
    SELECT k.*, st.stratum FROM kept k JOIN lat_strata st ON k.lat BETWEEN st.lat_min AND st.lat_max
), nlev AS (
    SELECT model, collection, variable, count(DISTINCT level) AS nl
    FROM kept WHERE level IS NOT NULL GROUP BY ALL
), box AS (
    SELECT model, collection, variable, level, stratum, min(lat) AS la0, max(lat) AS la1,
           min(lon) AS lo0, max(lon) AS lo1
    FROM s GROUP BY ALL
), units AS (
    SELECT model, collection, variable, level, stratum, trim(units) AS u, count(*) AS c
    FROM s WHERE units IS NOT NULL
    GROUP BY model, collection, variable, level, stratum, trim(units)
    QUALIFY row_number() OVER (PARTITION BY model, collection, variable, level, stratum
                               ORDER BY count(*) DESC, trim(units)) = 1
), ident AS (
    SELECT b.model, b.collection, b.variable, b.level, b.stratum,
           b.model || '|' || b.collection || '|' || b.variable || '|'
           || CASE WHEN b.level IS NULL THEN '0' WHEN n.nl < 72 THEN '1'
                   WHEN n.nl < 180 THEN '2' ELSE '3' END || '|'
           || replace(coalesce(u.u, ''), '/', ':') || '|'
           || CASE WHEN b.level IS NULL THEN '-1' WHEN b.level = 0 THEN '0'
                   ELSE CAST(round(b.level, 6) AS VARCHAR) END || '|'
           || CASE WHEN b.la0 = 0 THEN '0' ELSE CAST(round(b.la0, 6) AS VARCHAR) END || '|'
           || CASE WHEN b.la1 = 0 THEN '0' ELSE CAST(round(b.la1, 6) AS VARCHAR) END || '|'
           || CASE WHEN b.lo0 = 0 THEN '0' ELSE CAST(round(b.lo0, 6) AS VARCHAR) END || '|'
           || CASE WHEN b.lo1 = 0 THEN '0' ELSE CAST(round(b.lo1, 6) AS VARCHAR) END AS identity
    FROM box b
    LEFT JOIN units u ON u.model = b.model AND u.collection = b.collection
        AND u.variable = b.variable AND u.level IS NOT DISTINCT FROM b.level
        AND u.stratum = b.stratum
    LEFT JOIN nlev n ON n.model = b.model AND n.collection = b.collection AND n.variable = b.variable
), hashed AS (
    SELECT *, md5('\x6b\xa7\xb8\x10\x9d\xad\x11\xd1\x80\xb4\x00\xc0\x4f\xd4\x30\xc8'::BLOB || encode(identity)) AS h FROM ident
)
SELECT model, collection, variable, level, stratum, identity,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-'
       || substr('89ab', (position(substr(h, 17, 1) IN '0123456789abcdef') - 1) % 4 + 1, 1)
       || substr(h, 18, 3) || '-' || substr(h, 21, 12) AS uuid
FROM hashed

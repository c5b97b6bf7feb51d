-- Header summary per listed file.
SELECT path, model, n_vars, lat_name, lev_name, time_name, lev_name IS NOT NULL AS has_level,
       CAST(len(lat_axis) AS INTEGER) AS n_lat, lat_axis[1] AS lat_first,
       lat_axis[len(lat_axis)] AS lat_last, size_bytes = 0 AS truncated
FROM file_manifest

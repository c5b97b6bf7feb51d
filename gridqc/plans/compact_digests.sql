-- The compacted copy holds exactly the stored day digests, repeats included.
SELECT digest_path, model, period, tile, collection, variable, level, stratum, compression,
       total_weight, vmin, vmax, centroids
FROM day_digests

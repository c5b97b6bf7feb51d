-- Grid rows of catalog collections without the model's excluded variables.
SELECT g.path, g.model, g.collection, g.variable, g.units, g.time, g.level, g.lat, g.lon,
       g.value, g.ingested_at
FROM grid_values g
WHERE EXISTS (SELECT 1 FROM model_catalog c
              WHERE c.model = g.model AND list_contains(c.collections, g.collection))
  AND NOT EXISTS (SELECT 1 FROM model_catalog c
                  WHERE c.model = g.model AND list_contains(c.excluded, g.variable))

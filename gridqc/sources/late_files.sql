-- Files modified more than 48 hours after the start of their file date.
SELECT path, model, file_date, modified_at,
       CAST(trunc((epoch_us(modified_at) - epoch_us(CAST(file_date AS TIMESTAMP))) / 3600e6) AS BIGINT)
           AS lag_hours
FROM file_manifest
WHERE epoch_us(modified_at) - epoch_us(CAST(file_date AS TIMESTAMP)) > 48 * 3600e6

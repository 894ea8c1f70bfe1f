-- Text file identifiers derived from landed file locations.
SELECT 'charge' AS source, c.file_id,
       CASE r.fmt WHEN 'csv' THEN replace(regexp_extract(c.location, '[^/]*$'), '.csv', '')
                  WHEN 'json' THEN replace(regexp_extract(c.location, '[^/]*$'), '.json', '')
                  ELSE regexp_extract(c.location, '[^/]*$') END AS derived_id
FROM charge_files c LEFT JOIN hospital_registry r USING (hospital_id)
UNION ALL
SELECT 'network', file_id, 'payer_' || regexp_replace(regexp_extract(location, '[^/]*$'), '\.[^.]*$', '') FROM network_files

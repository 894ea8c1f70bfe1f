-- Landed files above 5 GiB.
SELECT 'charge' AS source, file_id, location, strlen(content) AS bytes FROM charge_files WHERE strlen(content) > 5368709120
UNION ALL
SELECT 'network', file_id, location, strlen(content) FROM network_files WHERE strlen(content) > 5368709120

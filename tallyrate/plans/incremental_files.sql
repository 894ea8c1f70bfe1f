-- Landed files that are new or changed against the file index.
WITH landed AS (SELECT 'charge' AS source, file_id, location, sha256(content) AS checksum FROM charge_files
                UNION ALL SELECT 'network', file_id, location, sha256(content) FROM network_files),
idx AS (SELECT file_url, checksum_sha256
        FROM (SELECT *, row_number() OVER (PARTITION BY file_url ORDER BY last_checked_at DESC NULLS LAST, id DESC) AS rn
              FROM file_index) WHERE rn = 1)
SELECT l.source, l.file_id, l.location, l.checksum, CASE WHEN i.file_url IS NULL THEN 'new' ELSE 'changed' END AS reason
FROM landed l LEFT JOIN idx i ON i.file_url = l.location
WHERE i.file_url IS NULL OR i.checksum_sha256 IS NULL OR lower(i.checksum_sha256) <> l.checksum

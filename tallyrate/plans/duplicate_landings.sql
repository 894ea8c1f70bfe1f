-- Standard-charge files that landed again with identical content.
WITH r AS (SELECT file_id, hospital_id,
                  first_value(file_id) OVER (PARTITION BY hospital_id, content ORDER BY landed_at, file_id) AS first_file_id,
                  row_number() OVER (PARTITION BY hospital_id, content ORDER BY landed_at, file_id) AS rn
           FROM charge_files)
SELECT file_id, hospital_id, first_file_id FROM r WHERE rn > 1

-- Savings of moving Ridgeway Health CPT 20602 cases to the cheapest Bayfield hospital.
WITH r AS (SELECT CASE WHEN lower(reporting_entity_name) LIKE '%ridgeway%' THEN 'Ridgeway Health' WHEN lower(reporting_entity_name) LIKE '%bayfield%' THEN 'Bayfield Health System' WHEN lower(reporting_entity_name) LIKE '%cedar point%' THEN 'Cedar Point Health' WHEN lower(reporting_entity_name) LIKE '%larkmoor%' THEN 'Larkmoor Medical Group' ELSE 'Other' END AS network, * FROM price_facts WHERE is_current AND billing_code = '20602' AND billing_code_type = 'CPT' AND negotiated_type = 'negotiated'),
src AS (SELECT CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS source_median_rate FROM r WHERE network = 'Ridgeway Health' HAVING count(*) > 0),
tgt AS (SELECT reporting_entity_name AS target_hospital, CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS target_median_rate
        FROM r WHERE network = 'Bayfield Health System' GROUP BY 1
        ORDER BY median(negotiated_rate), reporting_entity_name LIMIT 1)
SELECT source_median_rate, target_hospital, target_median_rate, CAST(round(CAST(printf('%.20f', source_median_rate - target_median_rate) AS DECIMAL(38,20)), 2) AS DOUBLE) AS savings
FROM src, tgt

-- Keystone Valley rates for CPT 20602 by Ridgeway Health hospital.
WITH r AS (SELECT CASE WHEN lower(reporting_entity_name) LIKE '%ridgeway%' THEN 'Ridgeway Health' WHEN lower(reporting_entity_name) LIKE '%bayfield%' THEN 'Bayfield Health System' WHEN lower(reporting_entity_name) LIKE '%cedar point%' THEN 'Cedar Point Health' WHEN lower(reporting_entity_name) LIKE '%larkmoor%' THEN 'Larkmoor Medical Group' ELSE 'Other' END AS network, * FROM price_facts WHERE is_current AND billing_code = '20602' AND billing_code_type = 'CPT')
SELECT reporting_entity_name, min(negotiated_rate) AS min_rate, CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS median_rate,
       max(negotiated_rate) AS max_rate, count(*) AS rate_count, count(DISTINCT plan_name) AS plan_count
FROM r WHERE network = 'Ridgeway Health' AND lower(plan_name) LIKE '%keystone valley%'
GROUP BY reporting_entity_name

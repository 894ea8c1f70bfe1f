-- Median of CPT 20602 in Ridgeway Health and Bayfield Health System.
WITH r AS (SELECT CASE WHEN lower(reporting_entity_name) LIKE '%ridgeway%' THEN 'Ridgeway Health' WHEN lower(reporting_entity_name) LIKE '%bayfield%' THEN 'Bayfield Health System' WHEN lower(reporting_entity_name) LIKE '%cedar point%' THEN 'Cedar Point Health' WHEN lower(reporting_entity_name) LIKE '%larkmoor%' THEN 'Larkmoor Medical Group' ELSE 'Other' END AS network, * FROM price_facts WHERE is_current AND billing_code = '20602' AND billing_code_type = 'CPT')
SELECT network, CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS median_rate, count(*) AS rate_count,
       count(DISTINCT reporting_entity_name) AS hospital_count
FROM r WHERE network IN ('Ridgeway Health', 'Bayfield Health System')
GROUP BY network

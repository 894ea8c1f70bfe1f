-- Ridgeway Health hospital with the lowest Keystone Valley professional median.
WITH r AS (SELECT CASE WHEN lower(reporting_entity_name) LIKE '%ridgeway%' THEN 'Ridgeway Health' WHEN lower(reporting_entity_name) LIKE '%bayfield%' THEN 'Bayfield Health System' WHEN lower(reporting_entity_name) LIKE '%cedar point%' THEN 'Cedar Point Health' WHEN lower(reporting_entity_name) LIKE '%larkmoor%' THEN 'Larkmoor Medical Group' ELSE 'Other' END AS network, * FROM price_facts WHERE is_current)
SELECT reporting_entity_name, CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS median_rate, count(*) AS rate_count
FROM r WHERE network = 'Ridgeway Health' AND billing_class = 'professional' AND lower(plan_name) LIKE '%keystone valley%'
GROUP BY reporting_entity_name ORDER BY median(negotiated_rate), reporting_entity_name LIMIT 1

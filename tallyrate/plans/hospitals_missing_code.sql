-- Hospitals with current rows but none for CPT 20602.
SELECT reporting_entity_name, count(*) AS record_count
FROM price_facts WHERE is_current
GROUP BY reporting_entity_name
HAVING count(*) FILTER (WHERE billing_code = '20602' AND billing_code_type = 'CPT') = 0

-- Lowest current rate of CPT 20602 and the hospitals holding it.
WITH r AS (SELECT reporting_entity_name, negotiated_rate FROM price_facts WHERE is_current AND billing_code = '20602' AND billing_code_type = 'CPT')
SELECT DISTINCT reporting_entity_name, negotiated_rate AS min_rate
FROM r WHERE negotiated_rate = (SELECT min(negotiated_rate) FROM r)

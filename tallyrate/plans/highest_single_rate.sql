-- The most expensive current rate.
WITH c AS (SELECT reporting_entity_name, billing_code_type, billing_code, name, plan_name, negotiated_type, negotiated_rate
           FROM price_facts WHERE is_current)
SELECT DISTINCT * FROM c WHERE negotiated_rate = (SELECT max(negotiated_rate) FROM c)

-- Every current rate of CPT 20602, cheapest first.
SELECT reporting_entity_name, plan_name, billing_class, negotiated_type, negotiated_rate, state_code
FROM price_facts WHERE is_current AND billing_code = '20602' AND billing_code_type = 'CPT'
ORDER BY negotiated_rate, reporting_entity_name NULLS LAST, plan_name NULLS LAST

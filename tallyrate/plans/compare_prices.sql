-- The 50 cheapest Virginia rows of code 20602.
SELECT reporting_entity_name AS network_name, name AS procedure_name, normalized_name, billing_code, billing_code_type,
       billing_class, negotiated_type, negotiated_rate, plan_name, city, state_code, zip_code,
       strftime(last_updated_on, '%Y-%m-%d') AS last_updated
FROM price_facts WHERE state_code = 'VA' AND billing_code = '20602'
ORDER BY negotiated_rate NULLS LAST, network_name NULLS LAST, procedure_name NULLS LAST, normalized_name NULLS LAST,
         billing_code NULLS LAST, billing_code_type NULLS LAST, billing_class NULLS LAST, negotiated_type NULLS LAST,
         plan_name NULLS LAST, city NULLS LAST, state_code NULLS LAST, zip_code NULLS LAST, last_updated NULLS LAST
LIMIT 50

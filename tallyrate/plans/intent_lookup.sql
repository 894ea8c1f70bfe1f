-- Current Virginia rows of CPT 20602, any code 14084, or a name containing 'knee'.
SELECT reporting_entity_name, CASE WHEN lower(reporting_entity_name) LIKE '%ridgeway%' THEN 'Ridgeway Health' WHEN lower(reporting_entity_name) LIKE '%bayfield%' THEN 'Bayfield Health System' WHEN lower(reporting_entity_name) LIKE '%cedar point%' THEN 'Cedar Point Health' WHEN lower(reporting_entity_name) LIKE '%larkmoor%' THEN 'Larkmoor Medical Group' ELSE 'Other' END AS network, state_code, billing_code_type, billing_code, name, plan_name,
       billing_class, negotiated_type, negotiated_rate
FROM price_facts
WHERE is_current AND state_code = 'VA'
  AND ((billing_code = '20602' AND billing_code_type = 'CPT') OR billing_code = '14084' OR coalesce(lower(name) LIKE '%knee%', false))

-- Network label of every distinct reporting entity name.
SELECT reporting_entity_name, CASE WHEN lower(reporting_entity_name) LIKE '%ridgeway%' THEN 'Ridgeway Health' WHEN lower(reporting_entity_name) LIKE '%bayfield%' THEN 'Bayfield Health System' WHEN lower(reporting_entity_name) LIKE '%cedar point%' THEN 'Cedar Point Health' WHEN lower(reporting_entity_name) LIKE '%larkmoor%' THEN 'Larkmoor Medical Group' ELSE 'Other' END AS network FROM (SELECT DISTINCT reporting_entity_name FROM price_facts)

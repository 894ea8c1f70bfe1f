-- Distinct plan labels of hospitals whose names contain 'ridgeway'.
SELECT reporting_entity_name, count(DISTINCT plan_name) AS plan_count, count(*) AS rate_count
FROM price_facts WHERE is_current AND lower(reporting_entity_name) LIKE '%ridgeway%'
GROUP BY reporting_entity_name

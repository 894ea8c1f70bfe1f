-- Current records and distinct codes per reporting entity.
SELECT reporting_entity_name, count(*) AS record_count,
       count(DISTINCT (billing_code_type, billing_code)) AS code_count
FROM price_facts WHERE is_current
GROUP BY reporting_entity_name

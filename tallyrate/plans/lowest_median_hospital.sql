-- Hospital with the lowest median rate for CPT 20602 (ties: smaller name).
SELECT reporting_entity_name, CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS median_rate, count(*) AS rate_count
FROM price_facts WHERE is_current AND billing_code = '20602' AND billing_code_type = 'CPT'
GROUP BY reporting_entity_name
ORDER BY median(negotiated_rate), reporting_entity_name
LIMIT 1

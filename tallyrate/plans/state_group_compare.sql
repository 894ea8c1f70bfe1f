-- CPT 20602 in Virginia against Maryland and DC.
WITH r AS (SELECT CASE WHEN state_code IN ('VA') THEN 'VA' WHEN state_code IN ('MD', 'DC') THEN 'MD/DC' END AS state_group, *
           FROM price_facts WHERE is_current AND billing_code = '20602' AND billing_code_type = 'CPT')
SELECT state_group, CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS median_rate, CAST(round(CAST(printf('%.20f', (sum(CAST(round(negotiated_rate * 100) AS HUGEINT))::DOUBLE / (count(*) * 100))) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_rate,
       count(*) AS rate_count, count(DISTINCT reporting_entity_name) AS hospital_count
FROM r WHERE state_group IS NOT NULL GROUP BY state_group

-- Virginia's current negotiated rates by entity, normalised name, code and class.
SELECT reporting_entity_name AS network, normalized_name, billing_code_type || ' ' || billing_code AS code, billing_class,
       count(*) AS rate_count, CAST(round(CAST(printf('%.20f', min(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS min_rate, CAST(round(CAST(printf('%.20f', max(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS max_rate,
       CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS median_rate, CAST(round(CAST(printf('%.20f', (sum(CAST(round(negotiated_rate * 100) AS HUGEINT))::DOUBLE / (count(*) * 100))) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_rate,
       CAST(round(CAST(printf('%.20f', stddev_samp(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS stddev_rate
FROM price_facts WHERE state_code = 'VA' AND is_current AND negotiated_type = 'negotiated'
GROUP BY 1, 2, 3, 4

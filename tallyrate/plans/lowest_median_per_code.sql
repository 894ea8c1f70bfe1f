-- Lowest-median (name, hospital) groups for CPT 20602, 14084 and 67491; ties kept.
WITH s AS (SELECT billing_code, name, reporting_entity_name, CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS median_rate,
                  count(*) AS rate_count
           FROM price_facts WHERE is_current AND billing_code IN ('20602', '14084', '67491')
             AND billing_code_type = 'CPT' AND negotiated_rate > 0
           GROUP BY 1, 2, 3)
SELECT * FROM s WHERE median_rate = (SELECT min(median_rate) FROM s s2 WHERE s2.billing_code = s.billing_code)

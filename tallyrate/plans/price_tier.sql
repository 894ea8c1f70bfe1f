-- Compared rows labelled low, mid or high against the upper median.
WITH r AS (SELECT reporting_entity_name AS network_name, name AS procedure_name, normalized_name, billing_code, billing_code_type,
       billing_class, negotiated_type, negotiated_rate, plan_name, city, state_code, zip_code,
       strftime(last_updated_on, '%Y-%m-%d') AS last_updated
FROM price_facts WHERE state_code = 'VA' AND billing_code = '20602'
ORDER BY negotiated_rate NULLS LAST, network_name NULLS LAST, procedure_name NULLS LAST, normalized_name NULLS LAST,
         billing_code NULLS LAST, billing_code_type NULLS LAST, billing_class NULLS LAST, negotiated_type NULLS LAST,
         plan_name NULLS LAST, city NULLS LAST, state_code NULLS LAST, zip_code NULLS LAST, last_updated NULLS LAST
LIMIT 50),
m AS (SELECT list_sort(list(negotiated_rate))[CAST(floor(count(*) / 2) AS BIGINT) + 1] AS m FROM r)
SELECT network_name, plan_name, negotiated_rate,
       CASE WHEN negotiated_rate / m < 0.85 THEN 'low' WHEN negotiated_rate / m > 1.2 THEN 'high' ELSE 'mid' END AS tier,
       (negotiated_rate - m) / m * 100 AS delta_pct
FROM r, m

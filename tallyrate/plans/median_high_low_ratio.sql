-- Highest over lowest hospital median for CPT 20602.
WITH m AS (SELECT reporting_entity_name, median(negotiated_rate) AS m FROM price_facts WHERE is_current AND billing_code = '20602' AND billing_code_type = 'CPT' GROUP BY 1)
SELECT CAST(round(CAST(printf('%.20f', max(m)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS max_median, CAST(round(CAST(printf('%.20f', min(m)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS min_median, CAST(round(CAST(printf('%.20f', max(m) / min(m)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS ratio,
       count(*) AS hospital_count
FROM m HAVING count(*) > 0

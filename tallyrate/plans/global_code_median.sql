-- Market-wide median of CPT 20602 over current rows.
SELECT CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS median_rate, count(*) AS rate_count,
       count(DISTINCT reporting_entity_name) AS hospital_count
FROM price_facts WHERE is_current AND billing_code = '20602' AND billing_code_type = 'CPT'

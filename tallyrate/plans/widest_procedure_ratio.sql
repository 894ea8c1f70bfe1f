-- Ten procedures with the largest highest-to-lowest rate ratio.
WITH s AS (SELECT billing_code, billing_code_type, name, count(DISTINCT reporting_entity_name) AS hospital_count,
                  CAST(round(CAST(printf('%.20f', min(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS min_rate, CAST(round(CAST(printf('%.20f', max(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS max_rate,
                  CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS median_rate,
                  CAST(round(CAST(printf('%.20f', max(negotiated_rate) / min(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS max_min_ratio
           FROM price_facts WHERE is_current AND negotiated_type <> 'percentage' AND negotiated_rate > 0 AND name IS NOT NULL
           GROUP BY 1, 2, 3 HAVING count(DISTINCT reporting_entity_name) >= 5 AND min(negotiated_rate) > 10),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY max_min_ratio DESC, billing_code_type, billing_code, name) AS INTEGER) AS ratio_rank FROM s)
SELECT * FROM r WHERE ratio_rank <= 10

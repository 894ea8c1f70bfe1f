-- Hospitals ranked by their CPT 20602 payer spread.
WITH s AS (SELECT reporting_entity_name, count(DISTINCT plan_name) AS num_payers,
                  CAST(round(CAST(printf('%.20f', min(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS min_rate, CAST(round(CAST(printf('%.20f', max(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS max_rate,
                  CAST(round(CAST(printf('%.20f', max(negotiated_rate) - min(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS rate_variance,
                  CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS median_rate,
                  CAST(round(CAST(printf('%.20f', (max(negotiated_rate) - min(negotiated_rate)) / nullif(min(negotiated_rate), 0) * 100) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pct_variance
           FROM price_facts WHERE is_current AND billing_code = '20602' AND billing_code_type = 'CPT' AND negotiated_type = 'negotiated'
           GROUP BY 1 HAVING count(DISTINCT plan_name) >= 2)
SELECT *, CAST(rank() OVER (ORDER BY rate_variance DESC) AS INTEGER) AS spread_rank FROM s

-- Per (code type, code, hospital) statistics of current rows with rank within the code.
WITH s AS (SELECT billing_code_type, billing_code, reporting_entity_name, count(*) AS rate_count,
                  CAST(round(CAST(printf('%.20f', min(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS min_rate, CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS median_rate,
                  CAST(round(CAST(printf('%.20f', max(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS max_rate, CAST(round(CAST(printf('%.20f', (sum(CAST(round(negotiated_rate * 100) AS HUGEINT))::DOUBLE / (count(*) * 100))) AS DECIMAL(38,20)), 2) AS DOUBLE) AS avg_rate
           FROM price_facts WHERE is_current GROUP BY 1, 2, 3)
SELECT *, CAST(rank() OVER (PARTITION BY billing_code_type, billing_code ORDER BY median_rate) AS INTEGER) AS code_rank FROM s

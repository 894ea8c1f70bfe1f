-- Hospital size against its CPT/HCPCS 20602 median, with Pearson correlation.
WITH c AS (SELECT reporting_entity_name, count(*) AS code_rate_count, CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS median_rate,
                  CAST(round(CAST(printf('%.20f', min(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS min_rate, CAST(round(CAST(printf('%.20f', max(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS max_rate,
                  CAST(round(CAST(printf('%.20f', max(negotiated_rate) - min(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS rate_spread
           FROM price_facts WHERE is_current AND billing_code = '20602' AND billing_code_type IN ('CPT', 'HCPCS')
             AND negotiated_rate > 0 GROUP BY 1),
t AS (SELECT reporting_entity_name, count(*) AS total_records FROM price_facts WHERE is_current GROUP BY 1),
j AS (SELECT c.*, t.total_records FROM c JOIN t USING (reporting_entity_name)),
k AS (SELECT *, corr(CAST(total_records AS DOUBLE), median_rate) OVER () AS p FROM j)
SELECT reporting_entity_name,
       CASE WHEN total_records < 50000 THEN '1_Small (<50K records)' WHEN total_records < 200000 THEN '2_Medium (50K-200K records)'
            WHEN total_records < 500000 THEN '3_Large (200K-500K records)' ELSE '4_Very Large (500K+ records)' END AS size_tier,
       total_records, code_rate_count, median_rate, min_rate, max_rate, rate_spread,
       CASE WHEN p IS NULL OR isnan(p) THEN NULL ELSE CAST(round(CAST(printf('%.20f', p) AS DECIMAL(38,20)), 4) AS DOUBLE) END AS pearson,
       CAST(rank() OVER (ORDER BY median_rate) AS INTEGER) AS rank_by_median,
       CAST(rank() OVER (ORDER BY total_records DESC) AS INTEGER) AS rank_by_size
FROM k

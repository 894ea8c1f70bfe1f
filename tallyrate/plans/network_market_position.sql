-- Ridgeway Health hospitals against the whole CPT 20602 market.
WITH r AS (SELECT * FROM price_facts WHERE is_current AND billing_code = '20602' AND billing_code_type = 'CPT' AND negotiated_type = 'negotiated'),
m AS (SELECT median(negotiated_rate) AS mm, (sum(CAST(round(negotiated_rate * 100) AS HUGEINT))::DOUBLE / (count(*) * 100)) AS ma, min(negotiated_rate) AS mn,
             max(negotiated_rate) AS mx, stddev_samp(negotiated_rate) AS sd FROM r),
h AS (SELECT reporting_entity_name, CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS h, CAST(round(CAST(printf('%.20f', (sum(CAST(round(negotiated_rate * 100) AS HUGEINT))::DOUBLE / (count(*) * 100))) AS DECIMAL(38,20)), 2) AS DOUBLE) AS ha,
             count(*) AS rate_count FROM r GROUP BY 1)
SELECT reporting_entity_name, h AS hospital_median_rate, ha AS hospital_avg_rate, rate_count,
       CAST(round(CAST(printf('%.20f', mm) AS DECIMAL(38,20)), 2) AS DOUBLE) AS market_median_rate, CAST(round(CAST(printf('%.20f', ma) AS DECIMAL(38,20)), 2) AS DOUBLE) AS market_avg_rate,
       CASE WHEN mx <> mn THEN CAST(round(CAST(printf('%.20f', (h - mn) / (mx - mn) * 100) AS DECIMAL(38,20)), 1) AS DOUBLE) END AS pct_of_market_range,
       CASE WHEN sd IS NOT NULL AND sd <> 0 THEN CAST(round(CAST(printf('%.20f', (h - ma) / sd) AS DECIMAL(38,20)), 2) AS DOUBLE) END AS z_score,
       CASE WHEN h <= mm THEN 'Below Metro Median' ELSE 'Above Metro Median' END AS vs_median_label
FROM h, m
WHERE (CASE WHEN lower(reporting_entity_name) LIKE '%ridgeway%' THEN 'Ridgeway Health' WHEN lower(reporting_entity_name) LIKE '%bayfield%' THEN 'Bayfield Health System' WHEN lower(reporting_entity_name) LIKE '%cedar point%' THEN 'Cedar Point Health' WHEN lower(reporting_entity_name) LIKE '%larkmoor%' THEN 'Larkmoor Medical Group' ELSE 'Other' END) = 'Ridgeway Health'

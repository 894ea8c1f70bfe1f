-- Percentile rank of Ridgeway Health hospitals by CPT 20602 median.
WITH h AS (SELECT reporting_entity_name, CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS median_rate
           FROM price_facts WHERE is_current AND billing_code = '20602' AND billing_code_type = 'CPT' AND negotiated_type = 'negotiated' GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY median_rate) AS INTEGER) AS median_rank, count(*) OVER () AS hospital_total FROM h)
SELECT reporting_entity_name, median_rate, median_rank, hospital_total,
       CAST(round(CAST(printf('%.20f', CASE WHEN hospital_total = 1 THEN 0 ELSE (median_rank - 1) * 100.0 / (hospital_total - 1) END) AS DECIMAL(38,20)), 1) AS DOUBLE) AS percentile
FROM r WHERE (CASE WHEN lower(reporting_entity_name) LIKE '%ridgeway%' THEN 'Ridgeway Health' WHEN lower(reporting_entity_name) LIKE '%bayfield%' THEN 'Bayfield Health System' WHEN lower(reporting_entity_name) LIKE '%cedar point%' THEN 'Cedar Point Health' WHEN lower(reporting_entity_name) LIKE '%larkmoor%' THEN 'Larkmoor Medical Group' ELSE 'Other' END) = 'Ridgeway Health'

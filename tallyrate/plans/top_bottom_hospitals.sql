-- Three most and least expensive (hospital, state) groups for CPT 20602.
WITH s AS (SELECT reporting_entity_name, state_code, CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS median_rate, count(*) AS rate_count
           FROM price_facts WHERE is_current AND billing_code = '20602' AND billing_code_type = 'CPT' AND negotiated_type = 'negotiated' GROUP BY 1, 2 HAVING count(*) >= 3),
r AS (SELECT *, rank() OVER (ORDER BY median_rate) AS ra, rank() OVER (ORDER BY median_rate DESC) AS rd FROM s)
SELECT reporting_entity_name, state_code, CASE WHEN lower(reporting_entity_name) LIKE '%ridgeway%' THEN 'Ridgeway Health' WHEN lower(reporting_entity_name) LIKE '%bayfield%' THEN 'Bayfield Health System' WHEN lower(reporting_entity_name) LIKE '%cedar point%' THEN 'Cedar Point Health' WHEN lower(reporting_entity_name) LIKE '%larkmoor%' THEN 'Larkmoor Medical Group' ELSE 'Other' END AS network,
       CASE state_code WHEN 'VA' THEN 'Virginia' WHEN 'DC' THEN 'Washington DC' WHEN 'MD' THEN 'Maryland' ELSE state_code END AS state_label,
       median_rate, rate_count,
       CASE WHEN ra <= 3 THEN 'Bottom 3 (Lowest Rate)' ELSE 'Top 3 (Highest Rate)' END AS ranking_group
FROM r WHERE ra <= 3 OR rd <= 3

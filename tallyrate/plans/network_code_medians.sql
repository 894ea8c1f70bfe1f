-- Each network's median for every code among current negotiated rows.
WITH r AS (SELECT CASE WHEN lower(reporting_entity_name) LIKE '%ridgeway%' THEN 'Ridgeway Health' WHEN lower(reporting_entity_name) LIKE '%bayfield%' THEN 'Bayfield Health System' WHEN lower(reporting_entity_name) LIKE '%cedar point%' THEN 'Cedar Point Health' WHEN lower(reporting_entity_name) LIKE '%larkmoor%' THEN 'Larkmoor Medical Group' ELSE 'Other' END AS network, * FROM price_facts WHERE is_current AND negotiated_type = 'negotiated'),
s AS (SELECT network, billing_code_type, billing_code, CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS median_rate,
             count(*) AS rate_count, count(DISTINCT reporting_entity_name) AS hospital_count FROM r GROUP BY 1, 2, 3)
SELECT *, CAST(rank() OVER (PARTITION BY billing_code_type, billing_code ORDER BY median_rate) AS INTEGER) AS network_rank FROM s

-- Named networks ranked by median for CPT 20602.
WITH r AS (SELECT CASE WHEN lower(reporting_entity_name) LIKE '%ridgeway%' THEN 'Ridgeway Health' WHEN lower(reporting_entity_name) LIKE '%bayfield%' THEN 'Bayfield Health System' WHEN lower(reporting_entity_name) LIKE '%cedar point%' THEN 'Cedar Point Health' WHEN lower(reporting_entity_name) LIKE '%larkmoor%' THEN 'Larkmoor Medical Group' ELSE 'Other' END AS network, * FROM price_facts WHERE is_current AND billing_code = '20602' AND billing_code_type = 'CPT'),
s AS (SELECT network, CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS median_rate, count(*) AS rate_count
      FROM r WHERE network <> 'Other' GROUP BY network)
SELECT network, median_rate, rate_count, CAST(rank() OVER (ORDER BY median_rate) AS INTEGER) AS median_rank FROM s

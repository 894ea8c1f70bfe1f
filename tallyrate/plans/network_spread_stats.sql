-- Spread of CPT 20602 rates per named network.
WITH r AS (SELECT CASE WHEN lower(reporting_entity_name) LIKE '%ridgeway%' THEN 'Ridgeway Health' WHEN lower(reporting_entity_name) LIKE '%bayfield%' THEN 'Bayfield Health System' WHEN lower(reporting_entity_name) LIKE '%cedar point%' THEN 'Cedar Point Health' WHEN lower(reporting_entity_name) LIKE '%larkmoor%' THEN 'Larkmoor Medical Group' ELSE 'Other' END AS network, * FROM price_facts WHERE is_current AND billing_code = '20602' AND billing_code_type = 'CPT')
SELECT network, CAST(round(CAST(printf('%.20f', min(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS min_rate, CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS median_rate,
       CAST(round(CAST(printf('%.20f', max(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS max_rate, CAST(round(CAST(printf('%.20f', stddev_samp(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS stddev_rate,
       count(*) AS rate_count
FROM r WHERE network <> 'Other' GROUP BY network

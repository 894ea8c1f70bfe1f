-- Institutional and professional share of each named network's current records.
WITH r AS (SELECT CASE WHEN lower(reporting_entity_name) LIKE '%ridgeway%' THEN 'Ridgeway Health' WHEN lower(reporting_entity_name) LIKE '%bayfield%' THEN 'Bayfield Health System' WHEN lower(reporting_entity_name) LIKE '%cedar point%' THEN 'Cedar Point Health' WHEN lower(reporting_entity_name) LIKE '%larkmoor%' THEN 'Larkmoor Medical Group' ELSE 'Other' END AS network, billing_class FROM price_facts
           WHERE is_current AND billing_class IN ('institutional', 'professional')),
c AS (SELECT network, billing_class, count(*) AS record_count FROM r WHERE network <> 'Other' GROUP BY 1, 2)
SELECT network, billing_class, record_count,
       CAST(round(CAST(printf('%.20f', record_count * 100.0 / CAST(sum(record_count) OVER (PARTITION BY network) AS DOUBLE)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pct_of_network
FROM c

-- Keystone Valley medians per hospital: overall, inpatient, outpatient.
WITH b AS (SELECT * FROM price_facts WHERE is_current AND lower(plan_name) LIKE '%keystone valley%'
           AND negotiated_type = 'negotiated' AND negotiated_rate > 0),
u AS (SELECT reporting_entity_name AS hospital, 'Overall' AS category, negotiated_rate FROM b
      UNION ALL SELECT reporting_entity_name, 'Inpatient', negotiated_rate FROM b WHERE billing_class = 'institutional'
      UNION ALL SELECT reporting_entity_name, 'Outpatient', negotiated_rate FROM b WHERE billing_class = 'professional'),
s AS (SELECT hospital, category, CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS median_rate, count(*) AS rate_count FROM u GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY median_rate) AS INTEGER) AS rate_rank FROM s

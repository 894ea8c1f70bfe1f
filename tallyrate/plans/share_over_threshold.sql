-- Share of hospitals with a CPT 20602 median above 20,000, with extremes.
WITH h AS (SELECT reporting_entity_name, CAST(round(CAST(printf('%.20f', median(negotiated_rate)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS m
           FROM price_facts WHERE is_current AND billing_code = '20602' AND billing_code_type = 'CPT' AND negotiated_rate > 0 GROUP BY 1)
SELECT count(*) AS total_hospitals, count(*) FILTER (WHERE m > 20000) AS hospitals_above,
       CAST(round(CAST(printf('%.20f', count(*) FILTER (WHERE m > 20000) * 100.0 / count(*)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS pct_above,
       CAST(round(CAST(printf('%.20f', median(m)) AS DECIMAL(38,20)), 2) AS DOUBLE) AS overall_median_rate,
       arg_min(reporting_entity_name, (-m, reporting_entity_name)) AS highest_median_hospital, max(m) AS highest_median_rate,
       arg_min(reporting_entity_name, (m, reporting_entity_name)) AS lowest_median_hospital, min(m) AS lowest_median_rate
FROM h HAVING count(*) > 0

-- Violations of each fact-table rule.
WITH f AS (SELECT * FROM price_facts),
c AS (SELECT
        count(*) FILTER (WHERE ingest_id IS NULL OR file_id IS NULL OR reporting_entity_name IS NULL OR billing_code_type IS NULL
                         OR billing_code IS NULL OR negotiated_type IS NULL OR negotiated_rate IS NULL OR state_code IS NULL) AS not_null,
        count(*) FILTER (WHERE negotiated_rate IS NULL OR isnan(negotiated_rate)
                         OR NOT (negotiated_rate > 0 AND negotiated_rate < 10000000)) AS rate_bounds,
        count(*) FILTER (WHERE state_code IS NULL OR NOT regexp_full_match(state_code, '[A-Z]{2}')) AS state_code,
        count(*) FILTER (WHERE trim(reporting_entity_name) = '') AS blank_name
      FROM f),
r AS (SELECT (SELECT count(*) FROM f) - (SELECT count(*) FROM (SELECT DISTINCT * FROM f)) AS repeated),
s AS (SELECT coalesce(sum(n), 0) AS stale_current
      FROM (SELECT count(DISTINCT ingest_id) AS k, count(*) AS n FROM f WHERE is_current
            GROUP BY lower(trim(reporting_entity_name))) WHERE k > 1)
SELECT 'not_null' AS rule, CAST(not_null AS BIGINT) AS violations FROM c
UNION ALL SELECT 'rate_bounds', rate_bounds FROM c
UNION ALL SELECT 'state_code', state_code FROM c
UNION ALL SELECT 'repeated', repeated FROM r
UNION ALL SELECT 'stale_current', CAST(stale_current AS BIGINT) FROM s
UNION ALL SELECT 'blank_name', blank_name FROM c

-- Current ingest run of every entity (trimmed, case-folded name), recomputed.
WITH times AS (SELECT ingest_id, max(ingested_at) AS ingested FROM price_facts GROUP BY 1),
runs AS (SELECT lower(trim(reporting_entity_name)) AS entity, ingest_id, count(*) AS rows,
                     count(*) FILTER (WHERE is_current) AS was_current
              FROM price_facts GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY entity ORDER BY ingested DESC NULLS LAST, ingest_id DESC) AS rn FROM runs JOIN times USING (ingest_id))
SELECT entity, ingest_id, rows, was_current, rn = 1 AS is_current FROM ranked

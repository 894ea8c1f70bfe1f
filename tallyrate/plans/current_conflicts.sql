-- Entities whose current rows come from more than one ingest run.
WITH cur AS (SELECT lower(trim(reporting_entity_name)) AS entity, * FROM price_facts WHERE is_current),
runs AS (SELECT entity, ingest_id, max(ingested_at) AS ingested FROM cur GROUP BY 1, 2),
latest AS (SELECT entity, ingest_id AS latest_ingest_id
           FROM (SELECT *, row_number() OVER (PARTITION BY entity ORDER BY ingested DESC NULLS LAST, ingest_id DESC) AS rn FROM runs)
           WHERE rn = 1)
SELECT c.entity, count(DISTINCT c.ingest_id) AS current_ingests, count(*) AS current_rows,
       count(DISTINCT c.reporting_entity_name) AS name_variants, any_value(l.latest_ingest_id) AS latest_ingest_id
FROM cur c JOIN latest l USING (entity)
GROUP BY c.entity HAVING count(DISTINCT c.ingest_id) >= 2

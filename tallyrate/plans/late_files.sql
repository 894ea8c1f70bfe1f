-- Runs that loaded an older publication than a run ingested before them.
WITH runs AS (SELECT lower(trim(reporting_entity_name)) AS entity, ingest_id, max(ingested_at) AS ingested,
                     max(last_updated_on) AS published
              FROM price_facts GROUP BY 1, 2),
d AS (SELECT * FROM runs WHERE ingested IS NOT NULL AND published IS NOT NULL)
SELECT a.entity, a.ingest_id, a.ingested, a.published, max(b.published) AS newest_earlier
FROM d a JOIN d b ON a.entity = b.entity AND b.ingested < a.ingested
GROUP BY a.entity, a.ingest_id, a.ingested, a.published
HAVING max(b.published) > a.published

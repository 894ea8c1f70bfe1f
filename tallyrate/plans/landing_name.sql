-- Landing file name of every discovered in-network file (network id 'payer').
WITH d AS (SELECT toc_id,
                  from_json(content, '{"reporting_structure": [{"reporting_plans": [{"plan_name": "VARCHAR", "plan_market_type": "VARCHAR"}], "in_network_files": [{"description": "VARCHAR", "location": "VARCHAR"}]}]}') AS doc
           FROM toc_files WHERE json_valid(content)),
s AS (SELECT toc_id, u.pos AS structure_pos, u.st
      FROM d, unnest(list_zip(d.doc.reporting_structure, range(1, len(d.doc.reporting_structure) + 1))) AS t(z),
           LATERAL (SELECT z[1] AS st, z[2] AS pos) u),
p AS (SELECT toc_id, structure_pos, st,
             unnest(coalesce(st.reporting_plans, [{'plan_name': 'Unknown Plan', 'plan_market_type': ''}])) AS plan
      FROM s),
f AS (SELECT toc_id, structure_pos, coalesce(plan.plan_name, 'Unknown Plan') AS plan_name,
             coalesce(plan.plan_market_type, '') AS plan_market_type, unnest(st.in_network_files) AS file
      FROM p WHERE coalesce(plan.plan_market_type, '') NOT IN ('individual', 'small_group'))
SELECT toc_id, plan_name, file.location AS location,
       'payer_' || replace(left(plan_name, 30), ' ', '_') || '_' || left(md5(file.location), 8)
       || CASE WHEN ends_with(file.location, '.gz') THEN '.json.gz' ELSE '.json' END AS landing_name
FROM f
WHERE file.location IS NOT NULL AND file.location <> ''

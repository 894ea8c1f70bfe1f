-- Five code types with the most current records.
WITH c AS (SELECT billing_code_type, count(*) AS record_count FROM price_facts WHERE is_current GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY record_count DESC, billing_code_type) AS INTEGER) AS type_rank FROM c)
SELECT * FROM r WHERE type_rank <= 5

-- Candidate codes found in the price data or proposed with confidence of at least 0.9.
WITH known AS (SELECT DISTINCT billing_code FROM price_facts)
SELECT c.candidate_id, c.request_id, c.billing_code, c.billing_code_type, c.confidence, k.billing_code IS NOT NULL AS found
FROM code_candidates c LEFT JOIN known k ON k.billing_code = c.billing_code
WHERE k.billing_code IS NOT NULL OR coalesce(c.confidence, -1) >= 0.9

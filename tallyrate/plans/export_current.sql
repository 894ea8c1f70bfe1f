-- Current Virginia rows, all columns.
SELECT * FROM price_facts WHERE state_code = 'VA' AND is_current

-- Display texts of every distinct current rate.
SELECT negotiated_rate, '$' || format('{:,}', CAST(CAST(round(CAST(printf('%.20f', negotiated_rate) AS DECIMAL(38,20)), 0) AS DOUBLE) AS BIGINT)) AS currency_text,
       format('{:,.1f}', CAST(round(CAST(printf('%.20f', negotiated_rate) AS DECIMAL(38,20)), 1) AS DOUBLE)) || '%' AS percent_text
FROM (SELECT DISTINCT negotiated_rate FROM price_facts WHERE is_current)

-- Hospitals, states and hospitals with a URL per network, plus a total.
SELECT network, count(*) AS hospital_count, count(DISTINCT state_code) AS state_count,
       count(*) FILTER (WHERE length(url) > 0) AS with_url
FROM hospital_registry GROUP BY network
UNION ALL
SELECT 'total', count(*), count(DISTINCT state_code), count(*) FILTER (WHERE length(url) > 0) FROM hospital_registry

-- uses: monthly_alerts
SELECT 'all' AS section, * EXCLUDE (segment) FROM monthly_alerts
UNION ALL
SELECT segment, * EXCLUDE (segment) FROM monthly_alerts WHERE segment IS NOT NULL

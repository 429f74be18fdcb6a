-- uses: daily_alerts
SELECT 'all' AS section, * EXCLUDE (segment) FROM daily_alerts
UNION ALL
SELECT segment, * EXCLUDE (segment) FROM daily_alerts WHERE segment IS NOT NULL

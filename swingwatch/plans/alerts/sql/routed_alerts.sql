-- uses: monthly_alerts
SELECT * FROM monthly_alerts WHERE segment IS NOT NULL

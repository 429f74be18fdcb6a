-- uses: monthly_alert_report, daily_alert_report
SELECT report, sheet, count(charges_change) AS flags, count(DISTINCT client) AS clients,
       count(charges_change) - count(client) AS null_clients,
       count(*) FILTER (isinf(charges_change)) AS infinite_changes,
       coalesce(sum(claims), 0)::BIGINT AS claims,
       coalesce(sum(charges), 0)::DECIMAL(38, 2) AS charges
FROM (VALUES ('monthly'), ('daily')) AS reports(report)
CROSS JOIN (VALUES ('all', 'Sheet1'), ('Medical', 'Medical'), ('Dental', 'Dental'), ('WC', 'WC'))
    AS sheets(section, sheet)
LEFT JOIN (SELECT 'monthly' AS report, * FROM monthly_alert_report
           UNION ALL BY NAME
           SELECT 'daily' AS report, * FROM daily_alert_report) USING (report, section)
GROUP BY report, sheet

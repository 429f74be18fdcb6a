-- uses: monthly_alerts, daily_alerts
SELECT report,
       count(flag) AS flags,
       count(*) FILTER (segment = 'Medical') AS medical,
       count(*) FILTER (segment = 'Dental') AS dental,
       count(*) FILTER (segment = 'WC') AS wc,
       flags - medical - dental - wc AS unrouted,
       unrouted = 0 AS balanced
FROM (VALUES ('monthly'), ('daily')) AS reports(report)
LEFT JOIN (
    SELECT 'monthly' AS report, segment, true AS flag FROM monthly_alerts
    UNION ALL
    SELECT 'daily', segment, true FROM daily_alerts
) USING (report)
GROUP BY report

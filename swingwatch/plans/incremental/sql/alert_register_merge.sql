-- uses: monthly_alert_backfill
SELECT client, product,
       CASE WHEN max(run_date) < '2024-06-20' THEN 'cleared'
            WHEN bool_or(run_date = '2024-06-19') THEN 'continuing'
            ELSE 'new' END AS state,
       min(run_date) AS first_flagged,
       max(run_date) AS last_flagged,
       count(*)::INT AS runs_flagged,
       arg_max(charges_change, run_date) AS last_change
FROM monthly_alert_backfill
WHERE run_date >= '2024-06-14'
GROUP BY client, product

-- uses: monthly_alert_backfill
WITH marked AS (
    SELECT *, if(charges_change > 0, 'up', 'down') AS direction,
           lag(run_date) OVER runs IS DISTINCT FROM run_date - 1
               OR sign(lag(charges_change) OVER runs) <> sign(charges_change) AS begins
    FROM monthly_alert_backfill
    WINDOW runs AS (PARTITION BY client, product ORDER BY run_date)
), numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY client, product ORDER BY run_date) AS episode
    FROM marked
)
SELECT client, product, min(run_date) AS first_date, max(run_date) AS last_date, direction,
       count(*)::INT AS run_days,
       if(direction = 'up', max(charges_change), min(charges_change)) AS peak_change,
       last_date = '2024-06-20' AS ongoing
FROM numbered
GROUP BY client, product, episode, direction

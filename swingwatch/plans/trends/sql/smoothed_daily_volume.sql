-- uses: client_days
WITH series AS (
    SELECT client, day, claims
    FROM client_days
    WHERE day >= '2024-02-21'
    QUALIFY sum(fact_rows) OVER (PARTITION BY client ORDER BY day) > 0
), levels AS (
    SELECT *, list_reduce(list(claims::DOUBLE) OVER (PARTITION BY client ORDER BY day),
                          lambda level, today: 0.1 * today + 0.9 * level) AS smoothed
    FROM series
)
SELECT client, day, claims,
       lag(smoothed) OVER (PARTITION BY client ORDER BY day) AS expected, smoothed
FROM levels

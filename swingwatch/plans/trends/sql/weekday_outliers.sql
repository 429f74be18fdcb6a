-- uses: client_days
SELECT client, day, claims,
       median(claims::DOUBLE) OVER earlier AS baseline,
       mad(claims::DOUBLE) OVER earlier AS spread,
       (claims - baseline) / greatest(spread, 1) AS score
FROM client_days
WINDOW earlier AS (
    PARTITION BY client, isodow(day) ORDER BY day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
)
QUALIFY day >= '2024-02-21' AND abs(score) >= 5

-- uses: window_claims
SELECT *, nullif(charges::DOUBLE / charges_prev::DOUBLE - 1, 'NaN') AS charges_change
FROM (
    SELECT client, product, segment, day, lag(day) OVER days AS day_prev,
           sum(cmallowed) AS charges, lag(sum(cmallowed)) OVER days AS charges_prev
    FROM window_claims
    GROUP BY client, product, segment, day
    WINDOW days AS (PARTITION BY client, product ORDER BY day)
)
WHERE abs(charges_change) >= 0.25

-- uses: eligible_claims
SELECT *, nullif(charges::DOUBLE / charges_prev::DOUBLE - 1, 'NaN') AS charges_change
FROM (
    SELECT client, product_group, week_id, lag(week_id) OVER weeks AS week_prev,
           sum(cmallowed) AS charges, lag(sum(cmallowed)) OVER weeks AS charges_prev
    FROM eligible_claims
    WHERE day <= '2024-06-16' AND week_id IS NOT NULL
    GROUP BY client, product_group, week_id
    WINDOW weeks AS (PARTITION BY client, product_group ORDER BY week_id)
)
WHERE abs(charges_change) >= 0.25

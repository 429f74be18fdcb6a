-- uses: window_claims
SELECT *, claims - claims_prev AS claims_diff, charges - charges_prev AS charges_diff
FROM (
    SELECT client, product, product_group, month_id, week_id, day,
           sum(claimcount)::BIGINT AS claims,
           sum(cmallowed) AS charges,
           lag(sum(claimcount)::BIGINT) OVER days AS claims_prev,
           lag(sum(cmallowed)) OVER days AS charges_prev
    FROM window_claims
    GROUP BY client, product, product_group, month_id, week_id, day
    WINDOW days AS (PARTITION BY client, product ORDER BY month_id NULLS FIRST, day)
)

-- uses: window_claims
SELECT *, claims - claims_prev AS claims_diff, charges - charges_prev AS charges_diff
FROM (
    SELECT client, product, month_id,
           sum(claimcount)::BIGINT AS claims,
           sum(cmallowed) AS charges,
           lag(sum(claimcount)::BIGINT) OVER months AS claims_prev,
           lag(sum(cmallowed)) OVER months AS charges_prev
    FROM window_claims
    GROUP BY client, product, month_id
    WINDOW months AS (PARTITION BY client, product ORDER BY month_id NULLS FIRST)
)

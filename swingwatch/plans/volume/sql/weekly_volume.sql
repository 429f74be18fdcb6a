-- uses: window_claims
SELECT week_id, sum(count_or_zero)::BIGINT AS claims, sum(amount_or_zero) AS charges
FROM window_claims
WHERE week_id IS NOT NULL
GROUP BY week_id

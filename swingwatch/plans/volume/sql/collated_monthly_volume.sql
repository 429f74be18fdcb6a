-- uses: joined_claims
SELECT lower(rtrim(client, ' ')) AS client, lower(rtrim(product, ' ')) AS product, month_id,
       sum(claimcount)::BIGINT AS claims,
       sum(cmallowed) AS charges,
       count(DISTINCT [joined_claims.client, joined_claims.product]) AS spellings
FROM joined_claims
WHERE lower(rtrim(eligibility, ' ')) = 'eligible' AND day BETWEEN '2024-02-21' AND '2024-06-20'
GROUP BY 1, 2, 3

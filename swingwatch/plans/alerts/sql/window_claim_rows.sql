-- uses: joined_claims
SELECT claimkey, client, product, eligibility, day, claimcount, cmallowed
FROM joined_claims
WHERE day BETWEEN '2024-02-21' AND '2024-06-20'

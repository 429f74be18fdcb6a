-- uses: joined_claims
SELECT *, coalesce(claimcount, 0) AS count_or_zero, coalesce(cmallowed, 0) AS amount_or_zero
FROM joined_claims
WHERE eligibility = 'Eligible'

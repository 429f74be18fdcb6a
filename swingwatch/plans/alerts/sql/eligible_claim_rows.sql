-- uses: eligible_claims
SELECT claimkey, client, product, eligibility, day, claimcount, cmallowed FROM eligible_claims

-- uses: joined_claims
SELECT claimkey, client, product, product_group, segment, eligibility, day, week_id, month_id,
       claimcount AS claim_count, cmallowed AS allowed_amount
FROM joined_claims

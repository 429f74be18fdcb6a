-- uses: joined_claims
SELECT DISTINCT product, segment FROM joined_claims WHERE segment IS NOT NULL

-- uses: current_claims
SELECT *
FROM current_claims
JOIN (SELECT claimkey, min(loadedat) AS first_loaded FROM fact_claim GROUP BY ALL) USING (claimkey)

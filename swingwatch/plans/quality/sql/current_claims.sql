-- The most recently loaded version of each claim.
SELECT DISTINCT ON (claimkey) * FROM fact_claim ORDER BY claimkey, loadedat DESC

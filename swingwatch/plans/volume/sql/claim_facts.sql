SELECT * FROM fact_claim

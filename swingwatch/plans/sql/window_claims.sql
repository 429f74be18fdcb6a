-- uses: eligible_claims
SELECT * FROM eligible_claims WHERE day BETWEEN '2024-02-21' AND '2024-06-20'

-- uses: eligible_claims
SELECT client, product, day, count(*) AS fact_rows, sum(claimcount)::BIGINT AS claims,
       sum(cmallowed) AS charges, max(loadedat) AS last_loaded
FROM eligible_claims
WHERE day IS NOT NULL
GROUP BY ALL

-- uses: eligible_claims
-- The claims and claim rows of every client on every day since the start of 2023.
SELECT client, day, sum(claims)::BIGINT AS claims, count(claimkey) AS fact_rows
FROM (
    SELECT client, day, count_or_zero AS claims, claimkey
    FROM eligible_claims
    WHERE day BETWEEN '2023-01-01' AND '2024-06-20'
    UNION ALL
    SELECT client, DATE '2023-01-01' + unnest(range(537))::INT, 0, NULL
    FROM (SELECT DISTINCT client FROM eligible_claims)
)
GROUP BY client, day

-- uses: eligible_claims
SELECT month_id, product_group,
       row_number() OVER (peers ORDER BY charges DESC, client NULLS FIRST)::INT AS place,
       client, charges,
       charges::DOUBLE / nullif(sum(charges) OVER peers, 0)::DOUBLE AS share
FROM (
    SELECT month_id, product_group, client, sum(amount_or_zero) AS charges
    FROM eligible_claims
    WHERE month_id IS NOT NULL
    GROUP BY ALL
)
WINDOW peers AS (PARTITION BY month_id, product_group)
QUALIFY place <= 5

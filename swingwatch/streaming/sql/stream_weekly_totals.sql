-- uses: eligible_claims
SELECT week_id, product_group, count(*) AS fact_rows,
       sum(count_or_zero)::BIGINT AS claims, sum(amount_or_zero) AS charges
FROM eligible_claims
WHERE week_id IS NOT NULL
GROUP BY ALL
